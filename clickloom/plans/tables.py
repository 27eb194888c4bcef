"""Create, inspect, compact and drop the tables in a destination folder."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.measures import cast_decimals_to_double
from clickloom.operators.relational import create_local_dataframe
from clickloom.operators.reports import totals
from clickloom.plans import inbox, load
from clickloom.schema import AD_EVENTS
from clickloom.sources import compaction, tables
from clickloom.sources.compaction import DEFAULT_FILE_BYTES
from clickloom.sources.store import Store

COMPACTION_COUNTS = "compaction_counts"


def create_tables(spark: SparkSession, destination: str) -> None:
    """Create any of the four tables that are missing as empty tables with their declared schemas."""
    tables.create_tables(Store(spark, destination))


def drop_tables(spark: SparkSession, destination: str) -> None:
    """Drop the four tables and reset their delivery load history."""
    store = Store(spark, destination)
    with store.transaction():
        tables.drop_tables(store)
        load.reset_load_history(store)
        store.drop(inbox.DELIVERY_COUNTS)
        store.drop(tables.DELIVERY_VERDICTS)


def show_table(spark: SparkSession, destination: str, name: str) -> DataFrame:
    """Read any table that a job has published."""
    return Store(spark, destination).read(name)


def list_folders(spark: SparkSession, destination: str) -> DataFrame:
    """List each table's folders for external readers. Folders with a null table name are unused and can be deleted."""
    store = Store(spark, destination)
    used_folders = [
        (name, folder) for name in store.names for folder in store.folders(name)
    ]
    unused_folders = [(None, folder) for folder in store.unused_folders()]
    return create_local_dataframe(
        spark, used_folders + unused_folders, "table_name string, folder string"
    )


def compact_table(
    spark: SparkSession,
    destination: str,
    name: str,
    file_bytes: int = DEFAULT_FILE_BYTES,
) -> None:
    """Compact the table partitions that have more files than the target file size requires."""
    compaction.compact(Store(spark, destination), name, file_bytes)


def compact_ad_events(
    spark: SparkSession, destination: str, file_bytes: int = DEFAULT_FILE_BYTES
) -> DataFrame:
    """Compact the event table and return daily totals with file counts before and after compaction.

    The old files stay readable until the new ones are committed. File counts are written to ``compaction_counts``.
    """
    store = Store(spark, destination)
    if store.partition_column(AD_EVENTS.name) != "event_date":
        raise ValueError(
            f"the events of {destination} are not stored by date; use compact_table"
        )
    with store.transaction():
        stats_before = compaction.get_partition_file_stats(store, AD_EVENTS.name)
        compaction.compact(store, AD_EVENTS.name, file_bytes)
        stats_after = compaction.get_partition_file_stats(store, AD_EVENTS.name)
        file_counts = (
            (day, stats_before[day][0], num_files)
            for day, (num_files, _) in stats_after.items()
        )
        file_counts_df = create_local_dataframe(
            spark, file_counts, "event_date date, files_before long, files_after long"
        )
        stored_counts_df = store.replace(COMPACTION_COUNTS, file_counts_df)
    return cast_decimals_to_double(
        totals(store.read(AD_EVENTS.name), "event_date").join(
            stored_counts_df, "event_date"
        )
    )
