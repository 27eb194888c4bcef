"""Incrementally load new deliveries and late-arriving files into existing tables.

All deliveries are validated in one pass, with the same result as loading them sequentially. A key
is inserted by the first delivery in which it occurs exactly once and its parent rows are available.
Every other row with that key is classified by comparison with that delivery's number.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators import admission
from clickloom.operators.bloom import apply_bloom_filter
from clickloom.operators.normalize import explode_interests, parse_csv_records
from clickloom.operators.relational import union_all
from clickloom.plans import load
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
from clickloom.sources.deliveries import CSV_FILES, CsvFile
from clickloom.sources.scratch import materialize, temporary_tables
from clickloom.sources.store import Store
from clickloom.sources.tables import append_rows, create_tables

DELIVERY_COUNTS = "delivery_counts"
_REJECT_REASONS = ("unsound", "known", "duplicate", "orphan")
_BEFORE_FIRST_DELIVERY = -1


def load_new_deliveries(
    spark: SparkSession, source: str, destination: str, multiline: bool = True
) -> DataFrame:
    """Append files not yet loaded into the destination, ordered by delivery name or number.

    A row is quarantined with the first matching reason: ``unsound`` (invalid), ``known`` (its key is already
    stored), ``duplicate`` (its key repeats within the delivery; all copies are rejected), ``orphan`` (its user
    or campaign is neither stored nor loaded with it). Existing rows are never updated, and all writes are
    committed atomically. Returns the row counts per delivery and table across all runs.
    """
    store = Store(spark, destination)
    files = load.find_new_files(store, deliveries.find_files(spark, source))

    def parse_file(csv_file: CsvFile) -> DataFrame:
        with deliveries.open_records(spark, files, csv_file, multiline) as records:
            return materialize(
                parse_csv_records(
                    records, csv_file.table, [*load.LINEAGE_COLUMNS, "delivery_no"]
                )
            )

    if files or DELIVERY_COUNTS not in store:
        with temporary_tables(spark), store.transaction():
            create_tables(store)
            load_no = load.record_loaded_files(store, files)
            campaigns, users, events = run_concurrently(
                spark, *(partial(parse_file, csv_file) for csv_file in CSV_FILES)
            )
            interests = explode_interests(
                users.where("complete"), [*load.LINEAGE_COLUMNS, "delivery_no"]
            )
            incoming = dict(zip(STORED_TABLES, (campaigns, users, interests, events)))
            validated = {}
            for tables in ((CAMPAIGNS, USERS), (USER_INTERESTS, AD_EVENTS)):
                tasks = (
                    partial(
                        _with_reject_reason, store, table, incoming[table], validated
                    )
                    for table in tables
                )
                results = run_concurrently(spark, *tasks)
                validated.update(zip(tables, results))
            rejected = union_all(
                load.to_quarantine_rows(df, table, load_no)
                for table, df in validated.items()
            )
            new_counts = union_all(
                _count_by_delivery(df, table) for table, df in validated.items()
            )
            run_concurrently(
                spark,
                *(
                    partial(append_rows, store, table, admission.filter_accepted(df))
                    for table, df in validated.items()
                ),
                partial(store.append, load.QUARANTINE, rejected),
                partial(store.append, DELIVERY_COUNTS, new_counts),
            )
    counts = store.read(DELIVERY_COUNTS)
    return counts.groupBy(*counts.columns[:2]).agg(
        *(F.sum(name).alias(name) for name in counts.columns[2:])
    )


def _with_reject_reason(
    store: Store, table: Table, typed: DataFrame, judged_parents: dict[Table, DataFrame]
) -> DataFrame:
    """Add a ``reason`` column to ``typed`` with each row's rejection reason, or null if it is accepted."""
    key_columns = list(table.key)
    delivery_no = F.col("delivery_no")
    valid_rows = typed.where(F.col("faults").isNull())
    fk_columns = {name for parent in table.parents for name in parent.key} - set(
        key_columns
    )
    # Foreign keys only matter when the key is unique within its delivery, so taking the minimum is safe.
    fk_aggs = (F.min(name).alias(name) for name in sorted(fk_columns))
    incoming_keys = valid_rows.groupBy(*key_columns, "delivery_no").agg(
        F.count("*").alias("copies"), *fk_aggs
    )
    incoming_keys = checked = materialize(
        incoming_keys.withColumn("has_parents", F.lit(True))
    )
    for parent in table.parents:
        first_deliveries = _find_first_deliveries(
            store,
            parent,
            incoming_keys,
            admission.filter_accepted(judged_parents[parent]),
        )
        has_parents = F.col("has_parents") & F.coalesce(
            F.col("since") <= delivery_no, F.lit(False)
        )
        checked = (
            checked.join(first_deliveries, list(parent.key), "left")
            .withColumn("has_parents", has_parents)
            .drop("since")
        )
    checked = materialize(checked) if table.parents else checked

    first_deliveries = _find_first_deliveries(
        store, table, incoming_keys, checked.where("copies = 1 AND has_parents")
    )
    reason = (
        F.when(F.col("since") < delivery_no, "known")
        .when(F.col("copies") > 1, "duplicate")
        .when(~F.col("has_parents"), "orphan")
    )
    key_reasons = checked.join(first_deliveries, key_columns, "left").select(
        *key_columns, "delivery_no", reason.alias("reason")
    )
    flagged = typed.join(
        materialize(admission.filter_rejected(key_reasons)),
        [*key_columns, "delivery_no"],
        "left",
    )
    return flagged.withColumn(
        "reason",
        F.when(F.col("faults").isNotNull(), "unsound").otherwise(F.col("reason")),
    )


def _find_first_deliveries(
    store: Store, table: Table, lookup_keys: DataFrame, accepted: DataFrame
) -> DataFrame:
    """Find the delivery number (``since``) that inserts each of ``lookup_keys`` into ``table``; -1 if already stored."""
    existing_keys = apply_bloom_filter(
        store.read(table.name), lookup_keys, table.key
    ).select(*table.key, F.lit(_BEFORE_FIRST_DELIVERY))
    key_deliveries = accepted.select(*table.key, "delivery_no").union(existing_keys)
    return materialize(
        key_deliveries.groupBy(*table.key).agg(F.min("delivery_no").alias("since"))
    )


def _count_by_delivery(df: DataFrame, table: Table) -> DataFrame:
    return df.groupBy("delivery_id", F.lit(table.name).alias("table_name")).agg(
        F.count("*").alias("rows_read"),
        F.count_if(F.col("reason").isNull()).alias("rows_loaded"),
        *(
            F.count_if(F.col("reason") == reason).alias(f"rows_{reason}")
            for reason in _REJECT_REASONS
        ),
    )
