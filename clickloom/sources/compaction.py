"""Compact the small files and folders created by frequent appends, without changing the data."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.sources.store import Store, parse_partition_value

DEFAULT_FILE_BYTES = 128 << 20
# Config key for the folder count per table or partition above which a stream triggers compaction.
MAX_FOLDERS_CONF = "spark.clickloom.maxFolders"
_DEFAULT_MAX_FOLDERS = 16


def get_partition_file_stats(
    store: Store, name: str
) -> dict[str | None, tuple[int, int]]:
    """Return the file count and total bytes per partition. An unpartitioned table has the single key None."""
    folder_stats = _get_folder_stats(store, store.folders(name))
    return {
        partition: tuple(map(sum, zip(*(folder_stats[folder] for folder in folders))))
        for partition, folders in _group_folders_by_partition(store, name).items()
    }


def compact(store: Store, name: str, file_bytes: int = DEFAULT_FILE_BYTES) -> None:
    """Rewrite the partitions that have more files than the target file size requires.

    Merged files compress better, so a partition may then need even fewer files and be compacted again.
    """
    partition_col = store.partition_column(name)
    previous_targets = {}
    with store.transaction():
        while target_file_counts := _plan_compaction(
            get_partition_file_stats(store, name), file_bytes, previous_targets
        ):
            previous_targets |= target_file_counts
            folders = store.folders(name, target_file_counts if partition_col else None)
            repartitioned_df = _repartition_by_file_count(
                store.read_folders(name, folders), partition_col, target_file_counts
            )
            store.replace_folders(name, repartitioned_df, folders, rebalance=False)


def limit_folder_count(store: Store, name: str) -> None:
    """Limit a growing table's folder count by merging its most recent folders.

    A folder is skipped while it is larger than all newer folders combined, so each row is rewritten
    only a logarithmic number of times.
    """
    max_folders = int(store.spark.conf.get(MAX_FOLDERS_CONF, str(_DEFAULT_MAX_FOLDERS)))
    fragmented_partitions = [
        folders
        for folders in _group_folders_by_partition(store, name).values()
        if len(folders) > max_folders
    ]
    folder_stats = _get_folder_stats(
        store, [folder for folders in fragmented_partitions for folder in folders]
    )
    folders_to_merge = []
    for folders in fragmented_partitions:
        while len(folders) > 2 and folder_stats[folders[0]][1] > sum(
            folder_stats[newer_folder][1] for newer_folder in folders[1:]
        ):
            folders = folders[1:]
        folders_to_merge += folders
    if folders_to_merge:
        df = store.read_folders(name, folders_to_merge)
        store.replace_folders(
            name,
            df if store.partition_column(name) else df.hint("rebalance"),
            folders_to_merge,
        )


def _plan_compaction(
    partition_stats: dict, file_bytes: int, previous_targets: dict
) -> dict:
    """Return each partition's target file count, if it is below both the current count and any previous target."""
    targets = {
        partition: max(1, math.ceil(size_bytes / file_bytes))
        for partition, (_, size_bytes) in partition_stats.items()
    }
    return {
        partition: num_files
        for partition, num_files in targets.items()
        if num_files
        < min(partition_stats[partition][0], previous_targets.get(partition, math.inf))
    }


def _repartition_by_file_count(
    df: DataFrame, partition_col: str | None, file_counts: dict
) -> DataFrame:
    if partition_col is None:
        return df.repartition(file_counts[None])
    num_files = F.map_from_arrays(
        F.lit(list(file_counts)), F.lit(list(file_counts.values()))
    )[F.col(partition_col).cast("string")]
    # Map columns cannot be hashed, and the remaining columns distribute rows evenly enough.
    row_hash = F.xxhash64(*(name for name, dtype in df.dtypes if "map<" not in dtype))
    return df.repartition(
        sum(file_counts.values()), partition_col, F.pmod(row_hash, num_files)
    )


def _group_folders_by_partition(store: Store, name: str) -> dict[str | None, list[str]]:
    folders_by_partition = defaultdict(list)
    for folder in store.folders(name):
        folders_by_partition[
            parse_partition_value(folder) if store.partition_column(name) else None
        ].append(folder)
    return folders_by_partition


def _get_folder_stats(
    store: Store, folders: Sequence[str]
) -> dict[str, tuple[int, int]]:
    """Count files and bytes per folder using Spark, matching folders by the path suffix after ``/write=``."""
    if not folders:
        return {}
    files_df = store.spark.read.format("binaryFile").load(
        list(folders), recursiveFileLookup=True
    )
    path_suffix = F.regexp_extract("path", ".*/write=(.*)/", 1)
    stats_by_suffix = {
        row[0]: tuple(row[1:])
        for row in files_df.groupBy(path_suffix)
        .agg(F.count("*"), F.sum("length"))
        .collect()
    }
    return {
        folder: stats_by_suffix.get(folder.rpartition("/write=")[2], (0, 0))
        for folder in folders
    }
