"""Streaming aggregations of ad events by campaign, device and location."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clickloom.functions import measures
from clickloom.functions.measures import (
    cast_decimals_to_double,
    coalesce_zero,
    sum_columns,
)
from clickloom.functions.times import DEFAULT_ANCHOR, event_date, floor_minutes
from clickloom.operators.merge import overlay
from clickloom.operators.normalize import EVENT_FEED, parse_valid_rows
from clickloom.operators.reports import trailing_months
from clickloom.schema import AD_EVENTS, RAW_AD_EVENTS, USERS
from clickloom.session import run_concurrently
from clickloom.sources.partitions import (
    add_totals,
    merge_partitions,
    collect_partition_values,
)
from clickloom.sources.scratch import materialize
from clickloom.sources.store import Store
from clickloom.sources.tables import read_table
from clickloom.streaming.batches import publish_batches
from clickloom.streaming.replay import DEFAULT_BATCHES, replay

HOURLY_METRICS = "hourly_campaign_metrics"
COUNTED_IMPRESSIONS = "counted_impressions"
UNTIMELY_EVENTS = "untimely_events"
DEVICE_CTR = "device_ctr"
REGIONAL_REVENUE = "regional_revenue"


def stream_hourly_campaign_metrics(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the event feed and return hourly campaign totals over deduplicated events."""
    store = replay(
        spark,
        "hourly_totals",
        data_dir,
        RAW_AD_EVENTS,
        "received_at",
        hourly_totals,
        destination,
        batches,
    )
    return cast_decimals_to_double(store.read(HOURLY_METRICS).drop("event_date"))


def hourly_totals(
    feed: DataFrame, destination: str, max_delay: timedelta = timedelta(hours=24)
) -> DataStreamWriter:
    """Aggregate impressions by campaign and hour, quarantining future-dated rows and those later than ``max_delay``.

    Rows with the same event id, campaign and timestamp are deduplicated into one impression, which has
    their maximum cost and is clicked if any of them is. Each micro-batch adds only its deltas to the
    totals. The lookup of previously counted impressions is pruned to the batch's event dates, which
    ``max_delay`` limits to the most recent partitions. Totals update immediately, without waiting for
    a watermark to close the hour.
    """
    impression_key = ["event_id", "campaign_id", "event_ts", "event_date"]
    group_key = ["campaign_id", "hour_start", "event_date"]
    is_on_time = F.col("received_at").between(
        F.col("event_ts"), F.col("event_ts") + max_delay
    )

    def deduplicate(df: DataFrame, clicked_alias: str, cost_alias: str) -> DataFrame:
        return df.groupBy(*impression_key).agg(
            F.bool_or("was_clicked").alias(clicked_alias),
            F.max("ad_cost").alias(cost_alias),
        )

    def update_totals(store: Store, batch_df: DataFrame) -> None:
        incoming = materialize(
            deduplicate(
                batch_df.where(is_on_time).select("*", event_date()),
                "was_clicked",
                "ad_cost",
            )
        )
        store.create(COUNTED_IMPRESSIONS, incoming.schema, partition_by="event_date")
        existing = store.read(
            COUNTED_IMPRESSIONS, collect_partition_values(incoming, "event_date")
        )
        already_counted = deduplicate(
            existing.join(incoming, impression_key, "left_semi"),
            "counted_click",
            "counted_cost",
        )
        deltas = (
            incoming.join(already_counted, impression_key, "left")
            .withColumn("hour_start", floor_minutes(F.col("event_ts"), 60))
            .groupBy(*group_key)
            .agg(
                F.count_if(F.col("counted_cost").isNull()).alias("total_impressions"),
                F.count_if(
                    F.col("was_clicked") & ~F.col("counted_click").eqNullSafe(True)
                ).alias("total_clicks"),
                F.sum(
                    F.greatest("ad_cost", "counted_cost")
                    - coalesce_zero("counted_cost")
                ).alias("total_spending"),
            )
        )
        run_concurrently(
            store.spark,
            partial(add_totals, store, HOURLY_METRICS, deltas, group_key, "event_date"),
            partial(store.append, COUNTED_IMPRESSIONS, incoming, rebalance=False),
            partial(store.append, UNTIMELY_EVENTS, batch_df.where(~is_on_time)),
        )

    valid_events = parse_valid_rows(feed, EVENT_FEED, ["row_id", "received_at"])
    return publish_batches(valid_events, destination, "hourly_totals", update_totals)


def stream_device_ctr(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the stored events and return the click-through rate per device over 24-hour sliding windows."""
    store = replay(
        spark,
        "device_rates",
        data_dir,
        AD_EVENTS,
        "event_ts",
        sliding_device_rates,
        destination,
        batches,
    )
    return store.read(DEVICE_CTR).drop("month_start")


def sliding_device_rates(
    events: DataFrame,
    destination: str,
    length: str = "24 hours",
    every: str = "6 hours",
) -> DataStreamWriter:
    """Upsert the click-through rate per sliding window and device.

    The state is small enough to need no watermark, so late events are never dropped.
    """
    window_start = F.col("window.start")
    rates = (
        events.groupBy(F.window("event_ts", length, every), "device")
        .agg(measures.impressions(), measures.clicks())
        .select(
            window_start.alias("period_start"),
            "device",
            "total_impressions",
            "total_clicks",
            measures.click_through_rate().alias("click_through_rate"),
            F.trunc(window_start.cast("date"), "month").alias("month_start"),
        )
    )

    def upsert_batch(store: Store, batch_df: DataFrame) -> None:
        merge_fn = partial(overlay, changes=batch_df, key=["period_start", "device"])
        merge_partitions(store, DEVICE_CTR, batch_df, "month_start", merge_fn)

    return publish_batches(
        rates, destination, "sliding_device_rates", upsert_batch, output_mode="update"
    )


def stream_regional_revenue(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    batches: int = DEFAULT_BATCHES,
    anchor: datetime = DEFAULT_ANCHOR,
) -> DataFrame:
    """Replay the stored events and return daily revenue by user location for the trailing month."""
    users = read_table(spark, data_dir, USERS)

    def build_writer(events: DataFrame, destination: str) -> DataStreamWriter:
        return daily_revenue(trailing_months(events, anchor), destination, users)

    store = replay(
        spark,
        "regional_revenue",
        data_dir,
        AD_EVENTS,
        "event_ts",
        build_writer,
        destination,
        batches,
    )
    return cast_decimals_to_double(store.read(REGIONAL_REVENUE))


def daily_revenue(
    events: DataFrame, destination: str, users: DataFrame
) -> DataStreamWriter:
    """Incrementally update the totals per day and location. Late events count toward their event date."""
    group_key = ["event_date", "user_location"]

    def update_totals(store: Store, batch_df: DataFrame) -> None:
        user_totals = batch_df.groupBy(event_date(), "user_id").agg(
            measures.impressions(), measures.revenue()
        )
        deltas = (
            user_totals.join(users, "user_id")
            .groupBy(*group_key)
            .agg(*sum_columns("total_impressions", "total_revenue"))
        )
        add_totals(store, REGIONAL_REVENUE, deltas, group_key, "event_date")

    return publish_batches(
        events.select("user_id", "event_ts", "ad_revenue"),
        destination,
        "daily_revenue",
        update_totals,
    )
