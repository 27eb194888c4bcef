"""Reprocess quarantined events once their missing user or campaign has been loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.measures import cast_decimals_to_double
from clickloom.operators import admission
from clickloom.operators.admission import PrimaryKey
from clickloom.operators.bloom import apply_bloom_filter
from clickloom.plans.maintenance import table_append
from clickloom.schema import AD_EVENTS, CAMPAIGNS, USERS
from clickloom.sources.scratch import materialize, temporary_tables
from clickloom.sources.store import Store
from clickloom.sources.tables import append_rows, read_current

RECOVERED = "recovered_event_ids"
_REJECTED_EVENTS = admission.rejected_table_name(AD_EVENTS)
_RETRYABLE_REASONS = ("orphan", "no_user", "no_campaign", "no_user_or_campaign")
_OUTPUT_COLUMNS = ("event_id", "user_id", "campaign_id", "event_ts", "ad_cost")


def retry_quarantine(
    spark: SparkSession, destination: str, data_dir: str | None = None
) -> DataFrame:
    """Move quarantined feed events to ``ad_events`` if their user and campaign now exist.

    The rest stay quarantined with a reason naming the missing parent, or ``duplicate`` if their ID has
    since been loaded. Returns the retried events, each with its ``outcome``. Users and campaigns are
    read from ``data_dir`` if the destination does not contain those tables.
    """
    store = Store(spark, destination)
    quarantine_df = store.read(_REJECTED_EVENTS)
    is_retryable = F.col("reason").isin(*_RETRYABLE_REASONS)
    with temporary_tables(spark), store.transaction():
        checked_df = candidates_df = materialize(
            _parse_rejected_events(quarantine_df.where(is_retryable)).withColumnRenamed(
                "reason", "old_reason"
            )
        )
        for parent in AD_EVENTS.parents:
            parent_df = read_current(store, data_dir or destination, parent)
            missing_keys_df = admission.find_missing_parent_keys(
                candidates_df, parent.key, parent_df
            )
            checked_df = checked_df.join(
                materialize(missing_keys_df.toDF(*parent.key, parent.name)),
                list(parent.key),
                "left",
            )
        is_user_missing, is_campaign_missing = (
            F.col(parent.name).isNotNull() for parent in (USERS, CAMPAIGNS)
        )
        orphan_reason = F.when(
            is_user_missing & is_campaign_missing, "no_user_or_campaign"
        )
        orphan_reason = orphan_reason.when(is_user_missing, "no_user").when(
            is_campaign_missing, "no_campaign"
        )
        primary_key = PrimaryKey(
            AD_EVENTS.key, store.read(AD_EVENTS.name), keep_lowest="row_id"
        )
        checked_df = admission.enforce_constraints(
            materialize(checked_df.withColumn("reason", orphan_reason)), primary_key
        )

        accepted_df = admission.filter_accepted(checked_df)
        store.replace(RECOVERED, accepted_df.select("event_id"))
        if not checked_df.where(
            ~F.col("reason").eqNullSafe(F.col("old_reason"))
        ).isEmpty():
            append_rows(store, AD_EVENTS, accepted_df)
            rejected_df = admission.filter_rejected(checked_df).select(
                *quarantine_df.columns
            )
            store.replace(
                _REJECTED_EVENTS, quarantine_df.where(~is_retryable).union(rejected_df)
            )

    recovered_ids_df = store.read(RECOVERED)
    recovered_df = apply_bloom_filter(
        store.read(AD_EVENTS.name), recovered_ids_df, AD_EVENTS.key
    ).join(recovered_ids_df, "event_id", "left_semi")
    pending_df = _parse_rejected_events(
        store.read(_REJECTED_EVENTS).where(is_retryable)
    ).select(*_OUTPUT_COLUMNS, "reason")
    return cast_decimals_to_double(
        recovered_df.select(
            *_OUTPUT_COLUMNS, F.lit("recovered").alias("outcome")
        ).union(pending_df)
    )


def retry_quarantined_events(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Append the event feed before the campaign and user feeds, then retry the orphaned events."""
    destination = Store(spark, destination).root
    table_append(spark, data_dir, destination, parents=False)
    table_append(spark, data_dir, destination, events=False)
    return retry_quarantine(spark, destination)


def _parse_rejected_events(rejected_df: DataFrame) -> DataFrame:
    return rejected_df.withColumn(
        "event", F.from_json("content", AD_EVENTS.schema)
    ).select(*rejected_df.columns, "event.*")
