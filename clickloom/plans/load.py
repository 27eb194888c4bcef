"""Load CSV deliveries into the four tables. See :mod:`clickloom.sources.deliveries` for the input format."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.times import DEFAULT_ANCHOR
from clickloom.operators import admission
from clickloom.operators.admission import (
    REJECTION_REASONS,
    ForeignKeyConstraint,
    PrimaryKey,
)
from clickloom.operators.normalize import explode_interests, parse_csv_records
from clickloom.operators.relational import (
    create_local_dataframe,
    count_rows_by_tag,
    tag_rows,
)
from clickloom.plans.reports import report_suite
from clickloom.schema import (
    AD_EVENTS,
    CAMPAIGNS,
    STORED_TABLES,
    USER_INTERESTS,
    USERS,
    Table,
)
from clickloom.session import run_concurrently
from clickloom.sources import deliveries
from clickloom.sources.deliveries import CSV_FILES, CsvFile, DeliveredFile
from clickloom.sources.files import Location
from clickloom.sources.scratch import temporary_tables
from clickloom.sources.store import Store
from clickloom.sources.tables import append_rows, create_tables

QUARANTINE = "quarantine"
LOAD_COUNTS = "load_counts"
LOADED_FILES = "loaded_files"
LINEAGE_COLUMNS = ("delivery_id", "source_file", "line_no", "line")


def load_dataset(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    event_batches: int = 1,
    max_steps: int | None = None,
    multiline: bool = False,
) -> DataFrame | None:
    """Load all new files into the destination as a single load, and quarantine rows that fail validation.

    A row is rejected with the first matching reason: ``unsound`` (invalid field or field count), ``duplicate``
    (its key repeats or is already stored; all copies are rejected), ``orphan`` (its user or campaign is not
    loaded). Returns the latest load's row counts per table.

    The load runs in steps, each committed atomically with its checkpoint, so rerunning an interrupted
    load resumes it. The steps are: parse and stage the records, load the parent tables, load each of the
    ``event_batches`` event batches (interests are loaded with the first), and record the row counts.
    ``max_steps`` stops a run early to fit a maintenance window, in which case ``None`` is returned.
    ``multiline`` allows line breaks inside quoted fields.
    """
    store = Store(spark, destination)
    load = _Load(store)
    steps_run, started = 0, False
    while load.unfinished() or not started:
        if not load.unfinished():
            load.begin(deliveries.find_files(spark, source), event_batches, multiline)
            started = True
        elif steps_run == max_steps:
            return None
        else:
            load.run_next_step()
            steps_run += 1
    return (
        store.read(LOAD_COUNTS).where(F.col("load_no") == load.number).drop("load_no")
    )


def load_and_report(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    anchor: datetime = DEFAULT_ANCHOR,
) -> DataFrame:
    """Load the deliveries, then publish the seven reports on the loaded tables to the same destination."""
    destination = Store(spark, destination).root
    load_dataset(spark, source, destination)
    return report_suite(spark, destination, destination, anchor)


def scan_csv(
    spark: SparkSession,
    source: str,
    file_name: str,
    destination: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read one of the three CSV files from every delivery into an all-string table, matching columns by header.

    Values are not cast or validated, but records with the wrong field count go to a separate table. For
    ``users.csv`` the two tables are ``users_text`` and ``users_set_aside``.
    """
    csv_files_by_name = {csv_file.name: csv_file for csv_file in CSV_FILES}
    if file_name not in csv_files_by_name:
        raise ValueError(f"file_name must be one of {', '.join(csv_files_by_name)}")
    csv_file = csv_files_by_name[file_name]
    stem = file_name.removesuffix(".csv")
    store = Store(spark, destination)
    files = deliveries.find_files(spark, source)
    with deliveries.open_records(
        spark, files, csv_file, multiline
    ) as records, store.transaction():
        outputs = {
            f"{stem}_text": records.where("complete").select(
                "delivery_id", *csv_file.headers
            ),
            f"{stem}_set_aside": records.where(~F.col("complete")).select(
                *LINEAGE_COLUMNS
            ),
        }
        run_concurrently(
            spark, *(partial(store.replace, name, df) for name, df in outputs.items())
        )
    return store.read(f"{stem}_text")


def find_new_files(store: Store, files: Sequence[DeliveredFile]) -> list[DeliveredFile]:
    """Return the ``files`` that have not yet been loaded into the store."""
    if LOADED_FILES not in store:
        return list(files)
    file_keys_df = create_local_dataframe(
        store.spark, ([file.key] for file in files), "key string"
    )
    new_keys = {
        key
        for (key,) in file_keys_df.join(
            store.read(LOADED_FILES), "key", "left_anti"
        ).collect()
    }
    return [file for file in files if file.key in new_keys]


def record_loaded_files(store: Store, files: Sequence[DeliveredFile]) -> int:
    """Mark ``files`` as loaded so that later loads skip them, and return the new load number."""
    with store.transaction():
        load_no = store.progress["loads_begun"] = (
            store.progress.get("loads_begun", 0) + 1
        )
        files_df = create_local_dataframe(
            store.spark,
            files,
            ", ".join(f"{name} string" for name in DeliveredFile._fields),
        )
        store.append(LOADED_FILES, files_df.withColumn("load_no", F.lit(load_no)))
    return load_no


def to_quarantine_rows(df: DataFrame, table: Table, load_no: int) -> DataFrame:
    """Return the rejected rows of a validated DataFrame in the quarantine table's schema."""
    labels = F.lit(load_no).alias("load_no"), F.lit(table.name).alias("table_name")
    return (
        admission.filter_rejected(df)
        .select(*labels, "reason", "faults", *LINEAGE_COLUMNS)
        .hint("rebalance")
    )


def reset_load_history(store: Store) -> None:
    """Clear the load history so that all deliveries can be reloaded."""
    with store.transaction():
        store.release_folder(store.progress.pop("load", {}).get("staging"))
        store.progress.pop("loads_begun", None)
        for name in (QUARANTINE, LOAD_COUNTS, LOADED_FILES):
            store.drop(name)


class _Load:
    """Runs the steps of a store's latest load. All state needed to resume is persisted in the store."""

    def __init__(self, store: Store):
        self._store = store
        self._spark = store.spark
        self._files: list[DeliveredFile] | None = None
        self._own_staging: Location | None = None

    @property
    def number(self) -> int:
        return self._record["number"]

    @property
    def _record(self) -> dict | None:
        return self._store.progress.get("load")

    def unfinished(self) -> bool:
        return bool(self._record) and len(self._record["done"]) < len(self._steps())

    def begin(
        self, files: Sequence[DeliveredFile], event_batches: int, multiline: bool
    ) -> None:
        """Start a load of the new files, if there are any or if this is the first load."""
        if event_batches < 1:
            raise ValueError("event_batches must be at least 1")
        store = self._store
        self._files = find_new_files(store, files)
        if self._files or not self._record:
            with store.transaction():
                create_tables(store)
                options = {"event_batches": event_batches, "multiline": multiline}
                store.progress["load"] = {
                    "number": record_loaded_files(store, self._files),
                    "done": [],
                    **options,
                }

    def run_next_step(self) -> None:
        name, step = next(
            (name, step)
            for name, step in self._steps().items()
            if name not in self._record["done"]
        )
        with temporary_tables(self._spark), self._store.transaction():
            step()
            self._record["done"].append(name)
            if not self.unfinished():
                self._store.release_folder(self._record["staging"])
        if self._own_staging and not self.unfinished():
            self._own_staging.remove()

    def _steps(self) -> dict[str, Callable[[], object]]:
        batches = range(self._record["event_batches"])
        return {
            "typed records": self._typed_records,
            "parents": self._load_parents,
            **{
                f"children {batch + 1}": partial(self._load_children, batch)
                for batch in batches
            },
            "counts": self._record_counts,
        }

    def _typed_records(self) -> Store:
        """Return the parsed records, staged in the destination until the load ends. Restage if any file is missing."""
        spark = self._spark
        store = self._store
        checkpoint = self._record
        root = Location(spark, store.root)
        if (
            "staging" not in checkpoint
            or (root / checkpoint["staging"]).file_count() != checkpoint["staged_files"]
        ):
            if self._files is None:
                files_df = (
                    store.read(LOADED_FILES)
                    .where(F.col("load_no") == self.number)
                    .drop("load_no")
                )
                self._files = [DeliveredFile(*row) for row in files_df.collect()]
            store.release_folder(checkpoint.get("staging"))
            checkpoint["staging"] = store.reserve_folder("staging")
            self._own_staging = root / checkpoint["staging"]
            staging = Store(spark, str(self._own_staging))
            with staging.transaction():
                run_concurrently(
                    spark,
                    *(
                        partial(self._stage, staging, csv_file)
                        for csv_file in CSV_FILES
                    ),
                )
            checkpoint["staged_files"] = self._own_staging.file_count()
        return Store(spark, str(root / checkpoint["staging"]))

    def _stage(self, staging: Store, csv_file: CsvFile) -> None:
        checkpoint, table = self._record, csv_file.table
        with deliveries.open_records(
            self._spark, self._files, csv_file, checkpoint["multiline"]
        ) as records:
            parsed = parse_csv_records(records, table, LINEAGE_COLUMNS)
            if table is AD_EVENTS and checkpoint["event_batches"] > 1:
                # Hash-partition by key so duplicates share a batch and each batch can be validated independently.
                batch = F.pmod(
                    F.xxhash64(F.coalesce("event_id", "line")),
                    checkpoint["event_batches"],
                )
                staging.append(
                    table.name,
                    parsed.withColumn("batch", batch),
                    partition_by="batch",
                    rebalance=False,
                )
            else:
                staging.append(table.name, parsed)

    def _load_parents(self) -> None:
        staging = self._typed_records()
        self._admit_all(
            {table: staging.read(table.name) for table in (CAMPAIGNS, USERS)}
        )

    def _load_children(self, batch: int) -> None:
        staging = self._typed_records()
        incoming = {
            AD_EVENTS: staging.read(
                AD_EVENTS.name, [batch] if self._record["event_batches"] > 1 else None
            )
        }
        if batch == 0:
            incoming[USER_INTERESTS] = explode_interests(
                staging.read(USERS.name).where("complete"), LINEAGE_COLUMNS
            )
        self._admit_all(incoming)

    def _admit_all(self, incoming: dict[Table, DataFrame]) -> None:
        run_concurrently(
            self._spark,
            *(
                partial(self._admit, table, parsed)
                for table, parsed in incoming.items()
            ),
        )

    def _admit(self, table: Table, parsed: DataFrame) -> None:
        store = self._store
        validated = admission.enforce_constraints(
            admission.flag_invalid(parsed),
            PrimaryKey(table.key, store.read(table.name)),
            *(
                ForeignKeyConstraint(parent.key, store.read(parent.name))
                for parent in table.parents
            ),
            identity=[
                "source_file",
                "line_no",
                *(["item_no"] if table is USER_INTERESTS else []),
            ],
        )
        run_concurrently(
            self._spark,
            partial(append_rows, store, table, admission.filter_accepted(validated)),
            partial(
                store.append,
                QUARANTINE,
                to_quarantine_rows(validated, table, self.number),
            ),
        )

    def _record_counts(self) -> None:
        """Record row counts, deriving loaded rows as read minus quarantined to avoid scanning the stored tables."""
        store = self._store
        staging = self._typed_records()
        incoming = {
            csv_file.table: staging.read(csv_file.table.name) for csv_file in CSV_FILES
        }
        incoming[USER_INTERESTS] = explode_interests(
            incoming[USERS].where("complete"), []
        )
        reject_count_columns = [f"rows_{reason}" for reason in REJECTION_REASONS]
        quarantined = store.read(QUARANTINE).where(F.col("load_no") == self.number)
        counts = count_rows_by_tag(
            STORED_TABLES,
            ["rows_read", *reject_count_columns],
            quarantined.select(
                "table_name", F.concat(F.lit("rows_"), "reason").alias("tag")
            ),
            *(tag_rows(df, table, "rows_read") for table, df in incoming.items()),
        )
        rows_loaded = F.col("rows_read") - sum(
            map(F.col, reject_count_columns), F.lit(0)
        )
        columns = [
            "table_name",
            "rows_read",
            rows_loaded.alias("rows_loaded"),
            *reject_count_columns,
        ]
        store.append(
            LOAD_COUNTS, counts.select(F.lit(self.number).alias("load_no"), *columns)
        )
