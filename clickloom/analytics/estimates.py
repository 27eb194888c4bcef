"""Approximate metrics from sketches and samples, for when exact results do not justify the shuffle cost."""

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions import measures
from clickloom.functions.measures import cast_decimals_to_double, sum_columns
from clickloom.functions.times import DEFAULT_ANCHOR, event_date
from clickloom.operators.reports import (
    filter_identified_events,
    totals,
    trailing_months,
)
from clickloom.schema import AD_EVENTS, CAMPAIGNS
from clickloom.sources.store import Store
from clickloom.sources.tables import read_table, read_tables

DAILY_REACH_TABLE = "daily_reach"
# 2^14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of percentile estimates is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000
_SKETCH_MERGE_GROUPS = 64


def approx_reach_rollup(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish daily sketches of each advertiser's users, and estimate monthly and total reach from them."""
    daily_sketches = build_daily_reach_sketches(
        *read_tables(spark, data_dir, AD_EVENTS, CAMPAIGNS)
    )
    return estimate_reach_by_period(
        Store(spark, destination).replace(DAILY_REACH_TABLE, daily_sketches)
    )


def build_daily_reach_sketches(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of user IDs per advertiser and day."""
    per_day = (
        filter_identified_events(events)
        .join(campaigns, "campaign_id")
        .groupBy("advertiser_name", event_date())
    )
    return per_day.agg(
        measures.impressions(),
        F.hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("users"),
    )


def estimate_reach_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate reach per month (``yyyy-MM``) and overall (``all``)."""
    period = F.explode(
        F.array(
            F.substring(F.col("event_date").cast("string"), 1, len("yyyy-MM")),
            F.lit("all"),
        )
    )
    return (
        daily_sketches.withColumn("period_name", period)
        .groupBy("advertiser_name", "period_name")
        .agg(
            *sum_columns("total_impressions"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("estimated_users"),
        )
    )


def approx_cost_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ad cost percentiles by device and slot size to guide bidding."""
    return cast_decimals_to_double(
        estimate_cost_percentiles(*read_tables(spark, data_dir, AD_EVENTS, CAMPAIGNS))
    )


def estimate_cost_percentiles(
    events: DataFrame,
    campaigns: DataFrame,
    percentiles: tuple[int, ...] = (10, 50, 90, 99),
) -> DataFrame:
    """Estimate all of a group's cost percentiles from one sketch, so they are monotonic."""
    costs = F.percentile_approx(
        F.col("ad_cost").cast("double"),
        [p / 100 for p in percentiles],
        _PERCENTILE_ACCURACY,
    )
    return (
        events.join(campaigns, "campaign_id")
        .groupBy("device", "ad_slot_size")
        .agg(
            measures.impressions(),
            *(costs[index].alias(f"p{p}_cost") for index, p in enumerate(percentiles)),
        )
    )


def approx_heavy_users(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find users with a disproportionate share of impressions, who are likely to be bots."""
    return find_heavy_users(read_table(spark, data_dir, AD_EVENTS), share)


def find_heavy_users(events: DataFrame, share: float = 0.001) -> DataFrame:
    """Return heavy hitters: every user with at least ``share`` of impressions, and none below half of that.

    The frequent-items sketch has a maximum error of 3.5 * impressions / sketch size, which here is
    about a quarter of ``share``. Only sketches are shuffled, and they are merged in two stages.
    """
    max_items_tracked = F.lit(math.ceil(10 / share))
    top_k = F.lit(math.ceil(2 / share))
    merged_sketch = (
        events.where(F.col("user_id").isNotNull())
        .withColumn("merger", F.spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .groupBy("merger")
        .agg(
            F.count("*").alias("all_impressions"),
            F.call_function(
                "approx_top_k_accumulate", F.col("user_id"), max_items_tracked
            ).alias("sketch"),
        )
        # Group by a constant so empty input yields no rows. A global aggregate would fail with no sketches to merge.
        .groupBy(F.lit(True))
        .agg(
            *sum_columns("all_impressions"),
            F.call_function(
                "approx_top_k_combine", F.col("sketch"), max_items_tracked
            ).alias("sketch"),
        )
    )
    top_users = F.inline(
        F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    )
    estimates = merged_sketch.select(
        top_users.alias("user_id", "estimated_impressions"), "all_impressions"
    )
    return estimates.where(
        F.col("estimated_impressions") >= F.col("all_impressions") * share * 0.8
    )


def approx_report_preview(
    spark: SparkSession,
    data_dir: str,
    anchor: datetime = DEFAULT_ANCHOR,
    one_in: int = 10,
) -> DataFrame:
    """Preview trailing-month impressions, clicks and spending by device from a deterministic sample."""
    return cast_decimals_to_double(
        estimate_totals_from_sample(
            trailing_months(read_table(spark, data_dir, AD_EVENTS), anchor), one_in
        )
    )


def estimate_totals_from_sample(events: DataFrame, one_in: int = 10) -> DataFrame:
    """Estimate device totals by sampling on the event ID hash, which is independent of row order and partitioning."""
    sample = events.where(F.pmod(F.xxhash64("event_id"), one_in) == 0)
    scaled_totals = (
        (F.col(f"total_{metric}") * one_in).alias(f"estimated_{metric}")
        for metric in ("impressions", "clicks", "spending")
    )
    return totals(sample, "device").select(
        "device", F.col("total_impressions").alias("sampled_rows"), *scaled_totals
    )
