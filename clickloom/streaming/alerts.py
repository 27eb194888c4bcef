"""Streaming jobs that detect budget threshold breaches and late-arriving clicks."""

from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clickloom.functions import measures
from clickloom.functions.measures import cast_decimals_to_double, coalesce_zero
from clickloom.functions.times import DEFAULT_ANCHOR, to_utc_instant, seconds_between
from clickloom.operators.normalize import EVENT_FEED, parse_valid_rows
from clickloom.operators.relational import first_per_key
from clickloom.operators.reports import BUDGET_WARNING_THRESHOLD, trailing_months
from clickloom.operators.sequences import Sequences, running_sum
from clickloom.schema import AD_EVENTS, CAMPAIGNS, RAW_AD_EVENTS
from clickloom.session import run_concurrently
from clickloom.sources.partitions import add_totals, hash_bucket
from clickloom.sources.scratch import materialize
from clickloom.sources.store import Store
from clickloom.sources.tables import read_table
from clickloom.streaming.batches import publish_batches
from clickloom.streaming.replay import DEFAULT_BATCHES, replay

BUDGET_ALERTS = "budget_alerts"
RUNNING_SPEND = "running_spend"
CLICK_CORRECTIONS = "click_corrections"
# Number of hash buckets in the running spend table. Each batch rewrites only the buckets it changes.
_DEFAULT_BUCKETS = 8


def stream_budget_alerts(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    batches: int = DEFAULT_BATCHES,
    anchor: datetime = DEFAULT_ANCHOR,
) -> DataFrame:
    """Replay the stored events, alerting once when a campaign's trailing-month spend exceeds 80% of its budget."""
    campaigns = read_table(spark, data_dir, CAMPAIGNS)

    def build_writer(events: DataFrame, destination: str) -> DataStreamWriter:
        return budget_watch(trailing_months(events, anchor), destination, campaigns)

    store = replay(
        spark,
        "budget_alerts",
        data_dir,
        AD_EVENTS,
        "event_ts",
        build_writer,
        destination,
        batches,
    )
    return cast_decimals_to_double(store.read(BUDGET_ALERTS))


def budget_watch(
    events: DataFrame,
    destination: str,
    campaigns: DataFrame,
    threshold: Decimal = BUDGET_WARNING_THRESHOLD,
    buckets: int = _DEFAULT_BUCKETS,
) -> DataStreamWriter:
    """Alert on the first event that takes each campaign's spend above ``threshold`` times its budget.

    Batches must arrive in event-time order. Events are sorted only for campaigns that could exceed
    the threshold in the current batch.
    """
    order_by = ["event_ts", "event_id"]
    spend_threshold = F.col("budget") * threshold

    def append_alerts(
        store: Store, batch_df: DataFrame, prior_spend: DataFrame
    ) -> None:
        at_risk_campaigns = (
            batch_df.groupBy("campaign_id")
            .agg(F.sum(F.greatest("ad_cost", F.lit(0))).alias("charged"))
            .join(campaigns, "campaign_id")
            .join(prior_spend, "campaign_id", "left")
            .where(coalesce_zero("total_spending") + F.col("charged") > spend_threshold)
            .select(
                "campaign_id",
                "budget",
                coalesce_zero("total_spending").alias("spent_before"),
            )
        )
        if BUDGET_ALERTS in store:
            at_risk_campaigns = at_risk_campaigns.join(
                store.read(BUDGET_ALERTS), "campaign_id", "left_anti"
            )
        candidate_events = materialize(
            batch_df.join(materialize(at_risk_campaigns), "campaign_id")
        )
        running_totals = (
            Sequences.of(candidate_events, ["campaign_id"], order_by)
            .with_columns(spent_in_batch=running_sum("ad_cost"))
            .rows
        )
        cumulative_spend = F.col("spent_before") + F.col("spent_in_batch")
        alerts = first_per_key(
            running_totals.where(cumulative_spend > spend_threshold),
            ["campaign_id"],
            *order_by
        ).select(
            "campaign_id",
            "event_id",
            F.col("event_ts").alias("alerted_at"),
            cumulative_spend.alias("spending_at_alert"),
            "budget",
        )
        store.append(BUDGET_ALERTS, alerts)

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        batch_spend = batch_df.groupBy(
            "campaign_id", hash_bucket("campaign_id", buckets)
        ).agg(measures.spending())
        store.create(RUNNING_SPEND, batch_spend.schema, partition_by="bucket")
        run_concurrently(
            store.spark,
            partial(append_alerts, store, batch_df, store.read(RUNNING_SPEND)),
            partial(
                add_totals,
                store,
                RUNNING_SPEND,
                batch_spend,
                ["campaign_id", "bucket"],
                "bucket",
            ),
        )

    costs = events.where(F.col("campaign_id").isNotNull()).select(
        "campaign_id", *order_by, "ad_cost"
    )
    return publish_batches(costs, destination, "budget_watch", process_batch)


def stream_late_clicks(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the event feed, matching late-arriving clicks to earlier unclicked records of the same event."""
    build_writer = click_corrections
    store = replay(
        spark,
        "late_clicks",
        data_dir,
        RAW_AD_EVENTS,
        "received_at",
        build_writer,
        destination,
        batches,
    )
    return cast_decimals_to_double(store.read(CLICK_CORRECTIONS))


def click_corrections(
    feed: DataFrame,
    destination: str,
    max_lag: timedelta = timedelta(hours=24),
    disorder: str = "1 hour",
    spread: int = 8,
) -> DataStreamWriter:
    """Join each unclicked record to the clicked records of the same event received within ``max_lag``.

    This is a stream-stream join that uses watermarks to evict old state; rows may arrive out of
    ``received_at`` order by up to ``disorder``. To mitigate skew, an event's unclicked records are salted
    across ``spread`` values, and the far fewer clicked records are replicated for every salt.
    """
    valid_records = parse_valid_rows(feed, EVENT_FEED, ["row_id", "received_at"])
    arrival_ts = to_utc_instant(F.col("received_at"))
    impressions = valid_records.where(~F.col("was_clicked")).select(
        "event_id",
        F.pmod(F.xxhash64("row_id"), spread).cast("int").alias("salt"),
        F.col("row_id").alias("impression_row_id"),
        F.col("received_at").alias("impression_received_at"),
        arrival_ts.alias("impression_arrival"),
    )
    clicks = valid_records.where("was_clicked").select(
        "event_id",
        F.explode(F.lit(list(range(spread)))).alias("salt"),
        F.col("row_id").alias("click_row_id"),
        "received_at",
        arrival_ts.alias("click_arrival"),
        "campaign_id",
        "ad_revenue",
    )
    # Adding days to a timestamp is affected by daylight saving time, so this bound is padded.
    # The filter on lag_seconds enforces the exact limit.
    impression_arrival = F.col("impression_arrival")
    in_join_window = F.col("click_arrival").between(
        impression_arrival, impression_arrival + (max_lag + timedelta(hours=2))
    )
    lag = seconds_between(F.col("impression_received_at"), F.col("received_at"))
    matched_clicks = (
        impressions.withWatermark("impression_arrival", disorder)
        .join(clicks.withWatermark("click_arrival", disorder), ["event_id", "salt"])
        .where(in_join_window)
        .select(
            "impression_row_id",
            "click_row_id",
            "event_id",
            "campaign_id",
            "ad_revenue",
            lag.alias("lag_seconds"),
        )
    )

    def append_corrections(store: Store, batch_df: DataFrame) -> None:
        store.append(
            CLICK_CORRECTIONS,
            batch_df.where(F.col("lag_seconds") <= max_lag.total_seconds()),
        )

    return publish_batches(
        matched_clicks, destination, "click_corrections", append_corrections
    )
