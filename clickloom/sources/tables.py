"""Read and write the tables declared in :mod:`clickloom.schema`."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from clickloom.functions.times import event_date
from clickloom.schema import AD_EVENTS, STORED_TABLES, Table
from clickloom.session import run_concurrently
from clickloom.sources.partitions import is_clustered_by
from clickloom.sources.store import Store

DELIVERY_VERDICTS = "delivery_verdicts"


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read tables from the store at ``data_dir``, falling back to ``<name>.parquet`` for unpublished ones.

    A strict load stores each delivery as a separate dataset with its own keys. If the folder contains
    several, select one with a suffix, as in ``warehouse#monday``.
    """
    store, delivery_id = Store(spark, data_dir), None
    folder, _, requested_id = str(data_dir).rpartition("#")
    if (
        folder
        and not store.names
        and DELIVERY_VERDICTS in (strict_store := Store(spark, folder))
    ):
        store, delivery_id = strict_store, requested_id
    if DELIVERY_VERDICTS in store:
        accepted_df = store.read(DELIVERY_VERDICTS).where("accepted")
        matching_df = (
            accepted_df
            if delivery_id is None
            else accepted_df.where(accepted_df["delivery_id"] == delivery_id)
        )
        if matching_df.count() != 1:
            raise ValueError(
                f"name one accepted delivery, as in {store.root}#<delivery_id>"
            )

    def load_table(table: Table) -> DataFrame:
        if table.name not in store:
            return spark.read.schema(table.schema).parquet(
                f"{store.root}/{table.name}.parquet"
            )
        if store.partition_column(table.name) == "delivery_id":
            return store.read(
                table.name, None if delivery_id is None else [delivery_id]
            ).drop("delivery_id")
        return store.read(table.name)

    return [load_table(table) for table in tables]


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return read_tables(spark, data_dir, table)[0]


def read_current(store: Store, data_dir: str, table: Table) -> DataFrame:
    """Read the latest version of ``table`` from ``store``, falling back to ``data_dir`` if it is not there yet."""
    return (
        store.read(table.name)
        if table.name in store
        else read_table(store.spark, data_dir, table)
    )


def create_tables(store: Store, tables: tuple[Table, ...] = STORED_TABLES) -> None:
    """Create any tables that do not exist yet. Events are partitioned by date."""
    with store.transaction():
        for table in tables:
            if table is AD_EVENTS:
                partitioned_schema = StructType(
                    [*table.schema, StructField("event_date", DateType())]
                )
                store.create(table.name, partitioned_schema, partition_by="event_date")
            else:
                store.create(table.name, table.schema)


def drop_tables(store: Store) -> None:
    with store.transaction():
        for table in reversed(STORED_TABLES):
            store.drop(table.name)


def append_rows(
    store: Store, table: Table, rows: DataFrame, rebalance: bool = True
) -> None:
    """Append rows to one of the four stored tables, creating it if needed. Performs no validation."""
    with store.transaction():
        create_tables(store, (table,))
        output_df = (
            rows.withColumn("event_date", event_date()) if table is AD_EVENTS else rows
        )
        store.append(table.name, output_df, rebalance=rebalance)


def replace_rows(store: Store, table: Table, rows: DataFrame) -> None:
    with store.transaction():
        store.drop(table.name)
        append_rows(store, table, rows)


def copy_missing(store: Store, data_dir: str, *tables: Table) -> None:
    """Seed the store by copying any missing ``tables`` from ``data_dir``."""
    missing_tables = [table for table in tables if table.name not in store]
    tables_to_copy = zip(
        missing_tables, read_tables(store.spark, data_dir, *missing_tables)
    )

    def copy_table(table: Table, rows: DataFrame) -> None:
        append_rows(
            store,
            table,
            rows,
            rebalance=table is AD_EVENTS and not is_clustered_by(rows, event_date()),
        )

    with store.transaction():
        run_concurrently(
            store.spark,
            *(partial(copy_table, table, rows) for table, rows in tables_to_copy),
        )
