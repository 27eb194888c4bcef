"""Merge changes into a partitioned table, reading and rewriting only the affected partitions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.measures import sum_columns
from clickloom.sources.scratch import materialize
from clickloom.sources.store import Store

# A write can skip the shuffle if its files would average at least this many rows and the file count
# stays low relative to the number of tasks and partitions.
_MIN_FILE_ROWS = 10_000
_MAX_FILES_PER_PARTITION = 8


def hash_bucket(name: str, num_buckets: int) -> Column:
    """Return a hash partition column for tables without a date. A table's bucket count must never change."""
    return F.pmod(F.xxhash64(name), num_buckets).cast("int").alias("bucket")


def collect_partition_values(df: DataFrame, column: str) -> list:
    """Collect the distinct partition values in ``df``, expected to be a short list of dates or bucket numbers."""
    return [row[0] for row in df.select(column).distinct().collect()]


def is_clustered_by(df: DataFrame, column: Column | str) -> bool:
    """Check whether ``df`` is clustered by ``column`` well enough to write few, large files without a shuffle.

    Eagerly scans that column. The result only affects file layout, never table contents.
    """
    rows_per_file = (
        df.select(F.spark_partition_id(), column)
        .toDF("task", "value")
        .groupBy("task", "value")
        .count()
    )
    max_files = _MAX_FILES_PER_PARTITION * (
        F.count_distinct("task") + F.count_distinct("value")
    )
    return bool(
        rows_per_file.agg(
            (F.avg("count") >= _MIN_FILE_ROWS) & (F.count("*") <= max_files)
        ).first()[0]
    )


def merge_partitions(
    store: Store,
    name: str,
    changes: DataFrame,
    partition_by: str,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Overwrite the partitions affected by ``changes`` with ``merge_fn`` applied to their existing rows."""
    with store.transaction():
        store.create(name, changes.schema, partition_by)
        if affected_partitions := collect_partition_values(changes, partition_by):
            store.replace_partitions(
                name,
                merge_fn(store.read(name, affected_partitions)),
                affected_partitions,
            )


def add_totals(
    store: Store, name: str, changes: DataFrame, key: Sequence[str], partition_by: str
) -> None:
    """Merge ``changes`` into an aggregate table by summing all non-key columns per ``key``."""
    changes = materialize(changes)
    sum_exprs = sum_columns(
        *(column for column in changes.columns if column not in key)
    )
    merge_partitions(
        store,
        name,
        changes,
        partition_by,
        lambda existing: existing.unionByName(changes).groupBy(*key).agg(*sum_exprs),
    )
