"""User behaviour analytics: sessions, cohort retention, ad fatigue and revenue attribution."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickloom.functions import measures
from clickloom.functions.measures import (
    cast_decimals_to_double,
    coalesce_zero,
    percent,
    safe_divide,
    sum_columns,
)
from clickloom.functions.times import event_date
from clickloom.operators.reports import filter_identified_events
from clickloom.operators.sequences import (
    Sequences,
    previous,
    remaining_sum,
    row_number,
    running_sum,
)
from clickloom.schema import AD_EVENTS
from clickloom.sources.tables import read_table

SESSION_GAP_MINUTES = 30
_EVENT_ORDER_COLUMNS = ("event_ts", "event_id")


def user_sessions(
    spark: SparkSession, data_dir: str, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Split each user's impressions into sessions and report metrics per session."""
    return cast_decimals_to_double(
        sessionize(
            read_table(spark, data_dir, AD_EVENTS), timedelta(minutes=gap_minutes)
        )
    )


def sessionize(events: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate events into user sessions, starting a new one after inactivity strictly longer than ``gap``."""
    is_session_start = F.coalesce(
        F.col("event_ts") > F.col("previous_ts") + gap, F.lit(True)
    )
    sessionized = (
        Sequences.of(
            events.where(F.col("user_id").isNotNull()),
            ["user_id"],
            _EVENT_ORDER_COLUMNS,
        )
        .with_columns(previous_ts=previous("event_ts"))
        .with_columns(session_no=running_sum(is_session_start.cast("int")))
    )
    return sessionized.rows.groupBy("user_id", "session_no").agg(
        F.min("event_ts").alias("session_start"),
        F.max("event_ts").alias("session_end"),
        measures.impressions(),
        measures.clicks(),
        F.count_distinct("campaign_id").alias("campaigns_seen"),
        F.max(F.when(is_session_start, F.col("device"))).alias("first_device"),
        measures.revenue(),
    )


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report active users, clicking users and retention for weekly cohorts."""
    return compute_cohort_retention(read_table(spark, data_dir, AD_EVENTS))


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute cohort retention by week, starting on Monday. Each window partition has at most one row per week."""
    cohorts = (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id", F.trunc(event_date(), "week").alias("week"))
        .agg(F.bool_or("was_clicked").alias("clicked"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(
            F.count("*").alias("active_users"),
            F.count_if("clicked").alias("clicking_users"),
        )
    )
    # Every user is active in their first week, so the maximum active user count is the cohort size.
    cohort_users = (
        F.max("active_users")
        .over(Window.partitionBy("cohort_week"))
        .alias("cohort_users")
    )
    cohorts_with_size = cohorts.select(
        "cohort_week", "weeks_since", cohort_users, "active_users", "clicking_users"
    )
    return cohorts_with_size.withColumn(
        "retention", safe_divide("active_users", "cohort_users")
    )


def ad_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report click-through rate by exposure number, and what a frequency cap would save."""
    return cast_decimals_to_double(
        aggregate_by_exposure(read_table(spark, data_dir, AD_EVENTS))
    )


def aggregate_by_exposure(events: DataFrame) -> DataFrame:
    """Aggregate metrics by exposure number (a user's n-th impression of a campaign).

    Totals beyond the n-th exposure are computed within each user and campaign and then summed, which
    avoids a global window over the result.
    """
    exposures = Sequences.of(
        filter_identified_events(events),
        ["user_id", "campaign_id"],
        _EVENT_ORDER_COLUMNS,
    ).with_columns(
        exposure_no=row_number(),
        spending_beyond=remaining_sum("ad_cost"),
        clicks_beyond=remaining_sum(F.col("was_clicked").cast("int")),
    )
    return exposures.rows.groupBy("exposure_no").agg(
        measures.impressions(),
        measures.clicks(),
        percent(measures.clicks(), measures.impressions()).alias("click_through_rate"),
        *sum_columns("spending_beyond", "clicks_beyond"),
    )


def revenue_attribution(
    spark: SparkSession, data_dir: str, lookback_days: int = 7
) -> DataFrame:
    """Attribute each click's revenue to the impressions that led up to it, to credit devices fairly."""
    return cast_decimals_to_double(
        attribute_revenue_by_device(
            read_table(spark, data_dir, AD_EVENTS), timedelta(days=lookback_days)
        )
    )


def attribute_revenue_by_device(events: DataFrame, lookback: timedelta) -> DataFrame:
    """Compute last-touch, first-touch and linear attribution per campaign and device.

    A click's touches are the events for the same user and campaign within ``lookback``, itself included.
    Joining clicks to touches would be quadratic. Instead, each event opens an interval of that length,
    and a sweep line processes interval starts, clicks and interval ends in time order:

    * the intervals open at a click are its touches;
    * a touch's linear credit is the sum of the revenue shares in its interval, computed as the running
      sum at its end minus the running sum at its start;
    * intervals end in the order they start, so a touch is first for all clicks since the previous end.
    """
    start, click, end = 0, 1, 2
    marker_kinds = F.when(F.col("was_clicked"), F.lit([start, click, end])).otherwise(
        F.lit([start, end])
    )
    kind = F.col("kind")
    markers = filter_identified_events(events).withColumn(
        "kind", F.explode(marker_kinds)
    )
    markers = markers.withColumn(
        "at",
        F.when(kind == end, F.col("event_ts") + lookback).otherwise(F.col("event_ts")),
    )

    touch_delta = F.when(kind == start, 1).when(kind == end, -1)
    click_flag = F.when(kind == click, 1)
    revenue = F.when(kind == click, F.col("ad_revenue"))
    # Use decimals so that the two running sums cancel exactly when an interval contains no clicks.
    revenue_share = F.try_divide(revenue, "touches").cast("decimal(29,15)")
    running_totals = (
        Sequences.of(markers, ["user_id", "campaign_id"], ["at", "kind", "event_id"])
        .with_columns(
            touches=running_sum(touch_delta),
            clicks=running_sum(click_flag),
            later_clicks=remaining_sum(click_flag),
        )
        .where(F.col("clicks") + F.col("later_clicks") > 0)
        .with_columns(earned=running_sum(revenue), shares=running_sum(revenue_share))
        .with_columns(
            earned_at_last_closing=previous(F.when(kind == end, F.col("earned")))
        )
    )

    def sum_within_intervals(cumulative_column: str) -> Column:
        return F.sum(
            F.when(kind == end, F.col(cumulative_column)).when(
                kind == start, -F.col(cumulative_column)
            )
        )

    first_touch_revenue = F.when(
        kind == end, F.col("earned") - coalesce_zero("earned_at_last_closing")
    )
    attribution = running_totals.rows.groupBy("campaign_id", "device").agg(
        coalesce_zero(F.sum(revenue)).alias("last_touch_revenue"),
        F.sum(first_touch_revenue).alias("first_touch_revenue"),
        sum_within_intervals("shares").alias("linear_revenue"),
        sum_within_intervals("clicks").alias("clicks_touched"),
    )
    return attribution.where(F.col("clicks_touched") > 0).drop("clicks_touched")
