"""Load each CSV delivery atomically, so invalid input never results in a partial load."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.measures import coalesce_zero
from clickloom.operators.admission import REJECTION_REASONS, find_missing_parent_keys
from clickloom.operators.merge import overlay
from clickloom.operators.normalize import explode_interests, parse_csv_records
from clickloom.operators.relational import create_local_dataframe
from clickloom.schema import (
    AD_EVENTS,
    CAMPAIGNS,
    STORED_TABLES,
    USER_INTERESTS,
    USERS,
    Table,
)
from clickloom.session import run_concurrently
from clickloom.sources.deliveries import (
    CSV_FILES,
    CsvFile,
    list_delivery_ids,
    find_files,
    open_records,
)
from clickloom.sources.scratch import materialize, temporary_tables
from clickloom.sources.store import Store
from clickloom.sources.tables import DELIVERY_VERDICTS

_COUNT_NAMES = {
    CAMPAIGNS: "campaigns_loaded",
    USERS: "users_loaded",
    USER_INTERESTS: "interests_loaded",
    AD_EVENTS: "events_loaded",
}


def load_dataset_strict(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Load each fully valid delivery as a separate dataset and return the validation results.

    All deliveries are validated in one pass, with ``delivery_id`` as part of every key. Tables are partitioned
    by ``delivery_id``, and results are written to ``delivery_verdicts``. Previously loaded deliveries are retained
    unless the source has one with the same ID. Other jobs can read a delivery as ``<destination>#<delivery_id>``.
    """
    store = Store(spark, destination)
    if DELIVERY_VERDICTS not in store and any(
        table.name in store for table in STORED_TABLES
    ):
        raise ValueError(f"{store.root} holds tables that are not kept by delivery")
    files = find_files(spark, source)
    delivery_ids = list_delivery_ids(spark, source, files)

    def read_csv(csv_file: CsvFile) -> DataFrame:
        with open_records(spark, files, csv_file, multiline) as records_df:
            return materialize(
                parse_csv_records(records_df, csv_file.table, ["delivery_id"])
            )

    def write_accepted(table: Table, df: DataFrame) -> None:
        accepted_df = df.join(results_df.where("accepted"), "delivery_id", "left_semi")
        accepted_df = accepted_df.select(*table.columns, "delivery_id")
        store.create(table.name, accepted_df.schema, partition_by="delivery_id")
        store.replace_partitions(table.name, accepted_df, delivery_ids)

    with temporary_tables(spark), store.transaction():
        campaigns_df, users_df, events_df = run_concurrently(
            spark, *(partial(read_csv, csv_file) for csv_file in CSV_FILES)
        )
        interests_df = explode_interests(users_df.where("complete"), ["delivery_id"])
        incoming_dfs = dict(
            zip(STORED_TABLES, (campaigns_df, users_df, interests_df, events_df))
        )
        deliveries_df = create_local_dataframe(
            spark, zip(delivery_ids), "delivery_id string"
        )
        results_df = materialize(_validate_deliveries(deliveries_df, incoming_dfs))
        store.create(DELIVERY_VERDICTS, results_df.schema)
        all_results_df = overlay(
            store.read(DELIVERY_VERDICTS), results_df, ["delivery_id"]
        )
        run_concurrently(
            spark,
            partial(store.replace, DELIVERY_VERDICTS, all_results_df),
            *(partial(write_accepted, table, df) for table, df in incoming_dfs.items()),
        )
    return store.read(DELIVERY_VERDICTS).join(deliveries_df, "delivery_id", "left_semi")


def _validate_deliveries(
    deliveries_df: DataFrame, incoming_dfs: dict[Table, DataFrame]
) -> DataFrame:
    """Return one row per delivery with its highest-priority rejection reason, or its row counts if valid."""
    checks_df = deliveries_df
    for table, df in incoming_dfs.items():
        key_checks_df = df.groupBy("delivery_id", *table.key).agg(
            F.count("*").alias(_COUNT_NAMES[table]),
            (F.count("faults") > 0).alias("unsound"),
            (F.count("*") > 1).alias("duplicate"),
        )
        checks_df = checks_df.unionByName(
            key_checks_df.drop(*table.key), allowMissingColumns=True
        )
    for parent in AD_EVENTS.parents:
        missing_keys_df = find_missing_parent_keys(
            incoming_dfs[AD_EVENTS], ("delivery_id", *parent.key), incoming_dfs[parent]
        )
        orphans_df = missing_keys_df.select("delivery_id", F.lit(True).alias("orphan"))
        checks_df = checks_df.unionByName(orphans_df, allowMissingColumns=True)

    reason = F.coalesce(*(F.when(F.bool_or(name), name) for name in REJECTION_REASONS))
    return checks_df.groupBy("delivery_id").agg(
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
        *(
            coalesce_zero(F.when(reason.isNull(), F.sum(name))).alias(name)
            for name in _COUNT_NAMES.values()
        ),
    )
