"""Read CSV deliveries into DataFrames with all fields as strings.

A delivery is a folder containing ``campaigns.csv``, ``users.csv`` and ``ad_events.csv``; other files
are ignored. Each of the three may be compressed, or be a folder of part files that each have a
header. A source folder is either a single delivery or contains deliveries at any depth. Folder names
may have a Hive-style ``key=`` prefix, and those starting with ``_`` or ``.`` are hidden.

Line 1 of a file is its header and every other non-empty line is a *record*. Spark's CSV reader
applies one column order to all files, reads an empty field as null and does not reliably detect a
wrong field count. Files are therefore read as text, which parallelizes just as well, and each line
is joined to its own file's header.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote as url_decoded

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickloom.functions.text import split_quoted, split_unquoted, unquote
from clickloom.operators.relational import create_local_dataframe
from clickloom.operators.sequences import Sequences, previous, running_sum
from clickloom.schema import AD_EVENTS, CAMPAIGNS, USERS, Table
from clickloom.session import defaults
from clickloom.sources.files import Location
from clickloom.sources.scratch import materialize

# Compression extensions that Spark supports, and archive or codec extensions it would misread as plain text.
_CODEC_EXTENSIONS = (
    ".bz2",
    ".deflate",
    ".gz",
    ".gzip",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)
_UNSUPPORTED_EXTENSIONS = (
    ".7z",
    ".br",
    ".lzma",
    ".lzo",
    ".rar",
    ".tar",
    ".tgz",
    ".xz",
    ".z",
    ".zip",
)
_URI_SCHEME_PATTERN = "^[^/]*/+"
# A layout takes about 300 bytes. Above this count, use a shuffle join instead of a broadcast join.
_MAX_BROADCAST_LAYOUTS = 1_000_000


@dataclass(frozen=True)
class CsvFile:
    """Format of one CSV file in a delivery. ``headers`` maps output columns to CSV header names."""

    name: str
    table: Table
    quoted: bool
    headers: dict[str, str]

    def split(self, line: Column) -> Column:
        return split_quoted(line) if self.quoted else split_unquoted(line)

    def value(self, field: Column) -> Column:
        return unquote(field) if self.quoted else field


# File names and header names defined by the delivery format.
CAMPAIGNS_CSV = CsvFile(
    "campaigns.csv",
    CAMPAIGNS,
    quoted=True,
    headers={
        "campaign_id": "CampaignID",
        "advertiser_name": "AdvertiserName",
        "campaign_name": "CampaignName",
        "campaign_start_date": "CampaignStartDate",
        "campaign_end_date": "CampaignEndDate",
        "targeting_criteria": "TargetingCriteria",
        "ad_slot_size": "AdSlotSize",
        "budget": "Budget",
        "remaining_budget": "RemainingBudget",
    },
)
USERS_CSV = CsvFile(
    "users.csv",
    USERS,
    quoted=True,
    headers={
        "user_id": "UserID",
        "age": "Age",
        "gender": "Gender",
        "user_location": "Location",
        "interests": "Interests",
        "signup_date": "SignupDate",
    },
)
AD_EVENTS_CSV = CsvFile(
    "ad_events.csv",
    AD_EVENTS,
    quoted=False,
    headers={
        "event_id": "EventID",
        "user_id": "UserID",
        "campaign_name": "CampaignName",
        "device": "Device",
        "event_ts": "Timestamp",
        "bid_amount": "BidAmount",
        "ad_cost": "AdCost",
        "was_clicked": "WasClicked",
        "click_ts": "ClickTimestamp",
        "ad_revenue": "AdRevenue",
    },
)
CSV_FILES = (CAMPAIGNS_CSV, USERS_CSV, AD_EVENTS_CSV)


class DeliveredFile(NamedTuple):
    """A file or part file in a delivery. ``key`` is its ``path`` without the compression extension."""

    delivery_id: str
    file_name: str
    path: str
    key: str


def find_files(spark: SparkSession, source_dir: str) -> list[DeliveredFile]:
    """List the files of all deliveries under ``source_dir``. Raise if the folder structure is ambiguous.

    A delivery's ID is its path relative to the source, without ``key=`` prefixes, or the source
    folder's name if the source is itself a delivery.
    """
    root = Location(spark, source_dir)
    if not root.exists():
        raise FileNotFoundError(f"there is no source folder {source_dir}")
    root_url = str(root)
    files_by_key = {}
    delivery_folders = {}
    root_depth = len(re.split("/+", root_url))
    for file_url in sorted(
        spark.read.text(_escape_glob(root_url), recursiveFileLookup=True).inputFiles()
    ):
        segments = re.split("/+", url_decoded(file_url))[root_depth:]
        if not segments:
            raise NotADirectoryError(
                f"{source_dir} is a file; give the folder of its delivery"
            )
        file_index = next(
            (
                index
                for index, segment in enumerate(segments)
                if _canonical_file_name(segment)
            ),
            None,
        )
        if file_index is None:
            continue
        path, folder = "/".join((root_url, *segments)), tuple(segments[:file_index])
        delivery = "/".join(
            map(_strip_partition_prefix, folder or root_url.split("/")[-1:])
        )
        key = _strip_codec_extension(path)
        if key.lower().endswith(_UNSUPPORTED_EXTENSIONS):
            raise ValueError(
                f"cannot read {path}; unpack it, or compress it as one of {' '.join(_CODEC_EXTENSIONS)}"
            )
        if key in files_by_key:
            raise ValueError(
                f"{path} and {files_by_key[key].path} are the same file twice"
            )
        if delivery_folders.setdefault(delivery, folder) != folder:
            raise ValueError(
                f"two folders of {root_url} are both the delivery {delivery}"
            )
        files_by_key[key] = DeliveredFile(
            delivery, _canonical_file_name(segments[file_index]), path, key
        )

    ancestors = {
        folder[:length]
        for folder in delivery_folders.values()
        for length in range(len(folder))
    }
    if conflicts := ancestors & set(delivery_folders.values()):
        raise ValueError(
            f"{'/'.join((root_url, *min(conflicts)))} holds both delivery files and further deliveries"
        )
    return list(files_by_key.values())


def list_delivery_ids(
    spark: SparkSession, source_dir: str, files: Sequence[DeliveredFile]
) -> list[str]:
    """Return the delivery IDs of ``files`` in natural sort order.

    Unless the source is itself a delivery, a top-level folder with none of the three files counts as
    an empty delivery.
    """
    root = Location(spark, source_dir)
    delivery_ids = {file.delivery_id for file in files}
    prefix = f"{root}/"
    top_level_names = {file.path.removeprefix(prefix).split("/")[0] for file in files}
    if not any(map(_canonical_file_name, top_level_names)):
        delivery_ids.update(
            _strip_partition_prefix(name)
            for name in root.folder_names()
            if name not in top_level_names
        )
    return sorted(delivery_ids, key=_natural_sort_key)


@contextmanager
def open_records(
    spark: SparkSession,
    files: Sequence[DeliveredFile],
    csv_file: CsvFile,
    multiline: bool = False,
) -> Iterator[DataFrame]:
    """Yield the records of the ``files`` that match ``csv_file``. Write them out before the context exits.

    Each record has ``delivery_id``, ``delivery_no`` (the delivery's index across all ``files``),
    ``source_file``, ``line_no``, ``line``, ``complete`` (whether its field count matches the header) and
    the file's columns, which are null if missing from the header.

    With ``multiline``, quoted fields may contain line breaks. This requires a sort, and an unbalanced
    quote then corrupts every line up to the next one rather than just its own line.

    Line numbers come from two scans that must use identical file splits. Splits normally depend on the
    number of active executors, so the minimum partition count is pinned while the context is open.
    """
    with defaults(
        spark,
        {"spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)},
    ):
        lines = _read_lines(spark, files, csv_file)
        if multiline and csv_file.quoted:
            lines = _merge_multiline_records(lines)
        yield _bind_fields(lines, csv_file, F.col("path"), "delivery_no")


def archived_records(lines: DataFrame, csv_file: CsvFile) -> DataFrame:
    """Parse records like :func:`open_records`, from a table with one row per delivery, file and line number."""
    lines = lines.where(F.col("file_name") == csv_file.name)
    is_header = F.col("line_no") == 1
    layouts = lines.where(is_header).select(
        "delivery_id", *_parse_header_layout(F.col("line"), csv_file)
    )
    return _bind_fields(
        _with_layouts(lines, layouts, ["delivery_id"]), csv_file, F.col("file_name")
    )


def _strip_partition_prefix(name: str) -> str:
    return name.split("=", 1)[-1]


def _strip_codec_extension(name: str) -> str:
    return name.rpartition(".")[0] if name.endswith(_CODEC_EXTENSIONS) else name


def _canonical_file_name(name: str) -> str | None:
    """Return the delivery file name matching ``name``, or None. Ignores ``key=`` and compression extensions."""
    name = _strip_codec_extension(_strip_partition_prefix(name))
    name = (
        name.rpartition(".")[0]
        if name.lower().endswith(_UNSUPPORTED_EXTENSIONS)
        else name
    )
    return name if any(name == csv_file.name for csv_file in CSV_FILES) else None


def _natural_sort_key(delivery: str) -> list:
    """Return a sort key that compares embedded numbers numerically, so 9 sorts before 10."""
    parts = re.split(r"(^-[0-9]+|[0-9]+)", delivery)
    return [
        [int(part) if index % 2 else part for index, part in enumerate(parts)],
        delivery,
    ]


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat paths as glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _read_lines(
    spark: SparkSession, files: Sequence[DeliveredFile], csv_file: CsvFile
) -> DataFrame:
    """Read each line with its line number and file layout. A first scan computes each split's offset and layout."""
    delivery_numbers = {
        name: index
        for index, name in enumerate(
            sorted({file.delivery_id for file in files}, key=_natural_sort_key)
        )
    }
    matching_files = [file for file in files if file.file_name == csv_file.name]
    file_metadata = [
        (
            re.sub(_URI_SCHEME_PATTERN, "", file.path),
            file.delivery_id,
            delivery_numbers[file.delivery_id],
        )
        for file in matching_files
    ]
    lines = spark.read.text(
        [_escape_glob(file.path) for file in matching_files], recursiveFileLookup=True
    ).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("scan_no"),
        F.col("value").alias("line"),
    )
    splits = lines.groupBy("path", "split").agg(
        F.count("*").alias("lines"),
        F.max("scan_no").alias("last_scan_no"),
        F.min_by(F.when(F.col("split") == 0, F.col("line")), "scan_no").alias("header"),
    )
    file_window = Window.partitionBy("path").orderBy("split")
    decoded_path = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
    layouts = splits.withColumn("header", F.first("header").over(file_window)).select(
        "path",
        "split",
        F.regexp_replace(decoded_path, _URI_SCHEME_PATTERN, "").alias("file"),
        (F.sum("lines").over(file_window) - F.col("last_scan_no")).alias("line_offset"),
        *_parse_header_layout(F.col("header"), csv_file),
    )
    file_metadata_df = create_local_dataframe(
        spark, file_metadata, "file string, delivery_id string, delivery_no int"
    )
    layouts = layouts.join(file_metadata_df, "file", "left")
    line_no = F.col("scan_no") + F.col("line_offset")
    return _with_layouts(lines, layouts, ["path", "split"]).withColumn(
        "line_no", line_no
    )


def _with_layouts(lines: DataFrame, layouts: DataFrame, key: list[str]) -> DataFrame:
    layouts = materialize(layouts)
    return lines.join(
        F.broadcast(layouts) if layouts.count() <= _MAX_BROADCAST_LAYOUTS else layouts,
        key,
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into records. A line continues a record if an odd number of quotes precedes it in its file."""
    file_columns = ["delivery_id", "delivery_no", "path", "width", "positions"]
    quote_count = F.regexp_count("line", F.lit('"'))
    record_start = F.when(
        (F.col("quotes_so_far") - quote_count) % 2 == 0, F.col("line_no")
    )
    lines_with_start = (
        Sequences.of(
            materialize(lines.select(*file_columns, "line_no", "line")),
            ["path"],
            ["line_no"],
        )
        .with_columns(quotes_so_far=running_sum(quote_count))
        .with_columns(last_start=previous(record_start))
        .rows.withColumn("start", F.coalesce(record_start, "last_start"))
    )
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"], "\n"
    )
    return (
        lines_with_start.groupBy(*file_columns, "start")
        .agg(record_text.alias("line"))
        .withColumnRenamed("start", "line_no")
    )


def _parse_header_layout(header: Column, csv_file: CsvFile) -> list[Column]:
    """Return the header's field count (``width``) and the ``positions`` of the expected columns, -1 if missing."""
    header_names = F.transform(
        csv_file.split(header), lambda field: csv_file.value(field)
    )
    expected_names = F.lit(list(csv_file.headers.values()))
    positions = F.transform(
        expected_names,
        lambda name: (F.array_position(header_names, name) - 1).cast("int"),
    )
    return [F.size(header_names).alias("width"), positions.alias("positions")]


def _bind_fields(
    lines: DataFrame, csv_file: CsvFile, source_file: Column, *extra_columns: str
) -> DataFrame:
    records = lines.where((F.col("line_no") != 1) & (F.col("line") != ""))
    fields = F.col("fields")
    return records.withColumn("fields", csv_file.split(F.col("line"))).select(
        "delivery_id",
        *extra_columns,
        source_file.alias("source_file"),
        "line_no",
        "line",
        (F.size(fields) == F.col("width")).alias("complete"),
        *(
            csv_file.value(F.get(fields, F.col("positions")[index])).alias(name)
            for index, name in enumerate(csv_file.headers)
        ),
    )
