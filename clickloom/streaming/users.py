"""Streaming user engagement metrics and sessionization, with support for out-of-order events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clickloom.analytics.behaviour import SESSION_GAP_MINUTES
from clickloom.functions import measures
from clickloom.functions.measures import sum_columns
from clickloom.functions.times import floor_minutes
from clickloom.schema import AD_EVENTS
from clickloom.sources.partitions import merge_partitions
from clickloom.sources.scratch import materialize
from clickloom.sources.store import Store
from clickloom.streaming.batches import publish_batches
from clickloom.streaming.replay import DEFAULT_BATCHES, replay

ENGAGEMENT = "live_user_engagement"
SESSIONS = "live_user_sessions"


def stream_user_engagement(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the stored events and return one engagement record per user."""
    store = replay(
        spark,
        "user_engagement",
        data_dir,
        AD_EVENTS,
        "event_ts",
        engagement_records,
        destination,
        batches,
    )
    return store.read(ENGAGEMENT)


def engagement_records(events: DataFrame, destination: str) -> DataStreamWriter:
    """Keep one small engagement record per user in streaming state, upserting only those a micro-batch changes."""
    click = F.when(
        F.col("was_clicked"), F.struct("event_ts", "event_id", "campaign_id")
    )
    engagement = (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            measures.impressions(),
            measures.clicks(),
            F.min("event_ts").alias("first_seen"),
            F.max("event_ts").alias("last_seen"),
            F.max(click)["campaign_id"].alias("last_clicked_campaign_id"),
        )
    )

    def upsert_batch(store: Store, batch_df: DataFrame) -> None:
        store.upsert(ENGAGEMENT, batch_df, ["user_id"], latest_by="total_impressions")

    return publish_batches(
        engagement,
        destination,
        "engagement_records",
        upsert_batch,
        output_mode="update",
    )


def stream_user_sessions(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the stored events and return the user sessions."""
    store = replay(
        spark,
        "user_sessions",
        data_dir,
        AD_EVENTS,
        "event_ts",
        live_sessions,
        destination,
        batches,
    )
    return store.read(SESSIONS).drop("end_date")


def live_sessions(
    events: DataFrame, destination: str, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataStreamWriter:
    """Maintain a table of sessions, including open ones. Late events extend or merge adjacent sessions.

    Spark's session windows emit a session only after the watermark closes it, and then drop its late
    events, so the output table serves as the state instead. It is partitioned by session end date,
    and each micro-batch prunes partitions older than its earliest event minus the session gap.
    """
    gap = timedelta(minutes=gap_minutes)
    start = F.col("session_start")
    end = F.col("session_end")

    def update_sessions(store: Store, batch_df: DataFrame) -> None:
        # Events in the same gap-sized time bucket share a session, so pre-aggregating them
        # bounds the number of spans per user per day, even for bots.
        spans = materialize(
            batch_df.groupBy(
                "user_id", floor_minutes(F.col("event_ts"), gap_minutes).alias("slot")
            )
            .agg(
                F.min("event_ts").alias("session_start"),
                F.max("event_ts").alias("session_end"),
                measures.impressions(),
                measures.clicks(),
                F.max("event_ts").cast("date").alias("end_date"),
            )
            .drop("slot")
        )
        store.create(SESSIONS, spans.schema, partition_by="end_date")
        min_end_date = spans.agg((F.min(start) - gap).cast("date")).first()[0]
        user_bounds = spans.groupBy("user_id").agg(
            (F.min(start) - gap).alias("earliest"), (F.max(end) + gap).alias("latest")
        )
        candidate_sessions = materialize(
            store.read(SESSIONS)
            .where(F.col("end_date") >= min_end_date)
            .join(user_bounds, "user_id")
            .where((end >= F.col("earliest")) & (start <= F.col("latest")))
            .select(*spans.columns)
        )
        spans_to_merge = candidate_sessions.unionByName(spans)

        def merge_sessions(existing: DataFrame) -> DataFrame:
            return existing.join(
                candidate_sessions, ["user_id", "session_start"], "left_anti"
            ).unionByName(_merge_intervals(spans_to_merge, gap))

        merge_partitions(store, SESSIONS, spans_to_merge, "end_date", merge_sessions)

    user_events = events.where(F.col("user_id").isNotNull()).select(
        "user_id", "event_ts", "was_clicked"
    )
    return publish_batches(user_events, destination, "live_sessions", update_sessions)


def _merge_intervals(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each user's spans that overlap or are at most ``gap`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    prev_max_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_pause", F.col("session_start") > prev_max_end + gap)
        .withColumn("session_no", F.count_if("after_pause").over(user_window))
        .groupBy("user_id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *sum_columns("total_impressions", "total_clicks"),
            F.max("end_date").alias("end_date"),
        )
        .drop("session_no")
    )
