"""Campaign version history (SCD Type 2) and spend per version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.measures import (
    TOTAL_COLUMNS,
    cast_decimals_to_double,
    coalesce_zero,
    safe_divide,
    sum_columns,
)
from clickloom.operators import merge
from clickloom.operators.normalize import CAMPAIGN_FEED, parse_valid_rows
from clickloom.operators.reports import totals
from clickloom.operators.sequences import Sequences, running_max, running_sum
from clickloom.schema import AD_EVENTS, CAMPAIGNS, RAW_CAMPAIGNS
from clickloom.sources.scratch import materialize, temporary_tables
from clickloom.sources.store import Store
from clickloom.sources.tables import read_table

CAMPAIGN_HISTORY = "campaign_history"
# The row ID and checksum of each feed row already applied to the history.
APPLIED_ROWS = "campaign_history_rows"


def campaign_history(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish every version of each campaign with its validity period.

    Later runs are incremental: they apply unprocessed feed rows on top of each campaign's current version.
    A campaign that is new to the history is seeded from its stored row, if it has one.
    """
    store = Store(spark, destination)
    with temporary_tables(spark), store.transaction():
        history, new_rows = _build_current_history(store, data_dir)
        store.replace(CAMPAIGN_HISTORY, history)
        store.append(APPLIED_ROWS, new_rows.select("row_id", "checksum"))
    return cast_decimals_to_double(store.read(CAMPAIGN_HISTORY))


def spend_by_campaign_version(
    spark: SparkSession, data_dir: str, history_dir: str | None = None
) -> DataFrame:
    """Aggregate events by the campaign version valid at event time, and compare spend with that version's budget.

    Versions are built as in ``campaign_history``, extending the history in ``history_dir`` if one exists.
    """
    history = materialize(
        _build_current_history(Store(spark, history_dir), data_dir)[0]
    )
    return cast_decimals_to_double(
        totals_by_version(read_table(spark, data_dir, AD_EVENTS), history)
    )


def totals_by_version(events: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate events by their campaign's highest version as of the event time, or version 0 if there is none.

    The as-of join unions versions and events in time order, to avoid joining each event to every version.
    """
    key_columns = ["campaign_id", "version_no"]
    attribute_columns = ["valid_from", "valid_to", "budget"]
    version_starts = history.select(
        *key_columns,
        F.col("valid_from").alias("event_ts"),
        F.lit(False).alias("is_event"),
    )
    impressions = events.where(F.col("campaign_id").isNotNull()).select(
        "campaign_id",
        "event_ts",
        "was_clicked",
        "ad_cost",
        "ad_revenue",
        F.lit(True).alias("is_event"),
    )
    timeline = Sequences.of(
        version_starts.unionByName(impressions, allowMissingColumns=True),
        ["campaign_id"],
        ["event_ts", "is_event"],
    )
    versioned_events = timeline.with_columns(
        reached=running_max("version_no")
    ).rows.where("is_event")
    version_totals = totals(
        versioned_events, "campaign_id", coalesce_zero("reached").alias("version_no")
    )

    versions = materialize(
        history.select(*key_columns, *attribute_columns)
        .unionByName(version_totals, allowMissingColumns=True)
        .groupBy(*key_columns)
        .agg(
            *(F.max(name).alias(name) for name in attribute_columns),
            *sum_columns(*TOTAL_COLUMNS),
        )
    )
    ordered_versions = Sequences.of(versions, ["campaign_id"], ["version_no"])
    cumulative = ordered_versions.with_columns(
        spending_to_date=running_sum("total_spending")
    )
    return cumulative.rows.select(
        *key_columns,
        *attribute_columns,
        *(coalesce_zero(name).alias(name) for name in TOTAL_COLUMNS),
        "spending_to_date",
        safe_divide("spending_to_date", "budget").alias("budget_used"),
    )


def _build_current_history(store: Store, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the stored history with the feed in ``data_dir`` applied, and the newly applied feed rows."""
    campaigns = read_table(store.spark, data_dir, CAMPAIGNS)
    incoming = parse_valid_rows(
        read_table(store.spark, data_dir, RAW_CAMPAIGNS),
        CAMPAIGN_FEED,
        ["row_id", "received_at"],
    )
    incoming = incoming.withColumn("checksum", F.xxhash64(*incoming.columns))
    if CAMPAIGN_HISTORY not in store:
        new_rows = materialize(incoming)
        return merge.build_version_history(campaigns, new_rows, CAMPAIGNS), new_rows
    new_rows = materialize(
        incoming.join(store.read(APPLIED_ROWS), ["row_id", "checksum"], "left_anti")
    )
    return (
        merge.extend_version_history(
            store.read(CAMPAIGN_HISTORY), campaigns, new_rows, CAMPAIGNS
        ),
        new_rows,
    )
