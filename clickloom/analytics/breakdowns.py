"""Delivery metrics broken down by device, slot size and user segment."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.measures import (
    TOTAL_COLUMNS,
    cast_decimals_to_double,
    percent,
    sum_columns,
)
from clickloom.functions.times import DEFAULT_ANCHOR, seconds_between
from clickloom.operators.reports import totals, trailing_months
from clickloom.operators.sequences import Sequences, remaining_sum, running_sum
from clickloom.operators.targeting import matchable_interests
from clickloom.schema import AD_EVENTS, CAMPAIGNS, USER_INTERESTS, USERS
from clickloom.sources.scratch import materialize
from clickloom.sources.tables import read_tables


def performance_cube(
    spark: SparkSession, data_dir: str, anchor: datetime = DEFAULT_ANCHOR
) -> DataFrame:
    """Report trailing-month totals by device, slot size and user location, with all subtotals."""
    events, campaigns, users = read_tables(spark, data_dir, AD_EVENTS, CAMPAIGNS, USERS)
    return cast_decimals_to_double(
        build_performance_cube(trailing_months(events, anchor), campaigns, users)
    )


def build_performance_cube(
    events: DataFrame, campaigns: DataFrame, users: DataFrame
) -> DataFrame:
    """Build the cube from pre-aggregated totals, since it expands each input row into eight.

    ``rolled_up`` is the grouping ID, a bitmask of rolled-up dimensions: device (4), slot size (2), location (1).
    """
    dimensions = ["device", "ad_slot_size", "user_location"]
    base_totals = totals(
        events.join(campaigns, "campaign_id").join(users, "user_id"), *dimensions
    )
    cube = base_totals.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"), *sum_columns(*TOTAL_COLUMNS)
    )
    return cube.select("rolled_up", *dimensions, *TOTAL_COLUMNS)


def segment_performance(
    spark: SparkSession, data_dir: str, anchor: datetime = DEFAULT_ANCHOR
) -> DataFrame:
    """Compare reach, click-through rate and revenue by interest, gender and age band in the trailing month."""
    events, users, user_interests = read_tables(
        spark, data_dir, AD_EVENTS, USERS, USER_INTERESTS
    )
    return cast_decimals_to_double(
        aggregate_by_segment(trailing_months(events, anchor), users, user_interests)
    )


def aggregate_by_segment(
    events: DataFrame, users: DataFrame, user_interests: DataFrame
) -> DataFrame:
    """Aggregate by segment. Users count in full under each of their interests, or under ``''`` if they have none."""
    interest = F.coalesce("interest", F.lit("")).alias("interest")
    age_band = (F.col("age") - F.pmod("age", 10)).alias("age_band")
    return (
        totals(events, "user_id")
        .join(users, "user_id")
        .join(matchable_interests(user_interests), "user_id", "left")
        .groupBy(interest, "gender", age_band)
        .agg(
            F.count("*").alias("reached_users"),
            *sum_columns("total_impressions", "total_clicks", "total_revenue"),
        )
        .withColumn("click_through_rate", percent("total_clicks", "total_impressions"))
    )


def click_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact percentiles of impression-to-click delay in seconds, by device and slot size."""
    return cast_decimals_to_double(
        compute_delay_percentiles(*read_tables(spark, data_dir, AD_EVENTS, CAMPAIGNS))
    )


def compute_delay_percentiles(
    events: DataFrame, campaigns: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute nearest-rank percentiles from a cumulative histogram.

    Spark's exact percentile would buffer all of a group's distinct delays in one task's memory.
    """
    group_columns = ["device", "ad_slot_size"]
    histogram = materialize(
        events.where(F.col("was_clicked") & (F.col("click_ts") >= F.col("event_ts")))
        .join(campaigns, "campaign_id")
        .groupBy(
            *group_columns,
            seconds_between(F.col("event_ts"), F.col("click_ts")).alias("delay"),
        )
        .count()
    )
    cumulative = Sequences.of(histogram, group_columns, ["delay"]).with_columns(
        up_to=running_sum("count"), beyond=remaining_sum("count")
    )
    group_size = F.col("up_to") + F.col("beyond")
    return cumulative.rows.groupBy(*group_columns).agg(
        F.sum("count").alias("timed_clicks"),
        *(
            F.min(
                F.when(F.col("up_to") * 100 >= group_size * percentile, F.col("delay"))
            ).alias(f"p{percentile}_seconds")
            for percentile in percentiles
        ),
        F.max("delay").alias("max_seconds"),
    )
