"""Campaign trends over time. Events are pre-aggregated by day to keep the row count per campaign small."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickloom.functions.measures import (
    cast_decimals_to_double,
    coalesce_zero,
    percent,
    safe_divide,
)
from clickloom.functions.times import (
    DEFAULT_ANCHOR,
    event_date,
    timestamp_ntz_literal,
    subtract_months,
)
from clickloom.operators.reports import events_since, totals_by_campaign
from clickloom.schema import AD_EVENTS
from clickloom.sources.tables import read_table


def rolling_campaign_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily series per campaign with rolling seven-day totals and click-through rate."""
    return cast_decimals_to_double(
        compute_rolling_weekly_metrics(read_table(spark, data_dir, AD_EVENTS))
    )


def compute_rolling_weekly_metrics(events: DataFrame) -> DataFrame:
    """Compute rolling weekly metrics, filling in missing dates so a seven-row window spans seven days."""
    campaign_window = Window.partitionBy("campaign_id")
    fill_end_date = F.coalesce(
        F.lead("active_date").over(campaign_window.orderBy("active_date")) - 1,
        "active_date",
    )
    daily_totals = (
        totals_by_campaign(events, event_date().alias("active_date"))
        .withColumn("last_covered", fill_end_date)
        .withColumn("event_date", F.explode(F.sequence("active_date", "last_covered")))
    )
    impressions, clicks, spending = (
        coalesce_zero(F.when(F.col("event_date") == F.col("active_date"), F.col(name)))
        for name in ("total_impressions", "total_clicks", "total_spending")
    )
    week_window = campaign_window.orderBy("event_date").rowsBetween(-6, 0)
    cumulative_window = campaign_window.orderBy("event_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return daily_totals.select(
        "campaign_id",
        "event_date",
        impressions.alias("day_impressions"),
        F.sum(impressions).over(week_window).alias("week_impressions"),
        F.sum(clicks).over(week_window).alias("week_clicks"),
        F.sum(spending).over(week_window).alias("week_spending"),
        percent(
            F.sum(clicks).over(week_window), F.sum(impressions).over(week_window)
        ).alias("week_ctr"),
        F.sum(spending).over(cumulative_window).alias("spending_to_date"),
    )


def month_over_month(
    spark: SparkSession, data_dir: str, anchor: datetime = DEFAULT_ANCHOR
) -> DataFrame:
    """Compare each campaign's spending and click-through rate in the trailing month with the month before."""
    events = read_table(spark, data_dir, AD_EVENTS)
    return cast_decimals_to_double(
        compare_periods(events, subtract_months(anchor, 2), subtract_months(anchor, 1))
    )


def compare_periods(
    events: DataFrame, previous_start: datetime, current_start: datetime
) -> DataFrame:
    """Aggregate campaign metrics for the previous and current periods in a single pass.

    The previous period is ``[previous_start, current_start)``; the current period is open-ended.
    """
    is_current = F.col("event_ts") >= timestamp_ntz_literal(current_start)
    periods = {"previous": ~is_current, "current": is_current}
    period_metrics = (
        events_since(events, previous_start)
        .where(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id")
        .agg(
            *(
                F.count_if(in_period).alias(f"{name}_impressions")
                for name, in_period in periods.items()
            ),
            *(
                coalesce_zero(F.sum(F.when(in_period, F.col("ad_cost")))).alias(
                    f"{name}_spending"
                )
                for name, in_period in periods.items()
            ),
            *(
                percent(
                    F.count_if(in_period & F.col("was_clicked")), F.count_if(in_period)
                ).alias(f"{name}_ctr")
                for name, in_period in periods.items()
            ),
        )
    )
    growth = safe_divide(
        F.col("current_spending") - F.col("previous_spending"), "previous_spending"
    )
    return period_metrics.withColumn("spending_growth", growth)


def spend_anomalies(
    spark: SparkSession, data_dir: str, min_days: int = 14, deviations: int = 5
) -> DataFrame:
    """Find days with anomalous spending for each campaign."""
    return cast_decimals_to_double(
        detect_spend_outliers(
            read_table(spark, data_dir, AD_EVENTS), min_days, deviations
        )
    )


def detect_spend_outliers(
    events: DataFrame, min_days: int = 14, deviations: int = 5
) -> DataFrame:
    """Return days whose spending is more than ``deviations`` median absolute deviations (MAD) from the median.

    The median and MAD are used because they are robust to outliers.
    """
    daily_record = F.struct("event_date", F.col("total_spending").alias("day_spending"))

    def absolute_deviation(record: Column) -> Column:
        return F.abs(record["day_spending"] - F.col("median_spending"))

    def is_outlier(record: Column) -> Column:
        return (F.col("median_deviation") > 0) & (
            absolute_deviation(record) > F.col("median_deviation") * deviations
        )

    return (
        totals_by_campaign(events, event_date())
        .groupBy("campaign_id")
        .agg(F.collect_list(daily_record).alias("days"))
        .where(F.size("days") >= min_days)
        .withColumn("median_spending", _exact_median(F.col("days.day_spending")))
        .withColumn(
            "median_deviation", _exact_median(F.transform("days", absolute_deviation))
        )
        .select(
            "campaign_id",
            F.inline(F.filter("days", is_outlier)),
            "median_spending",
            "median_deviation",
        )
    )


def _exact_median(amounts: Column) -> Column:
    """Return the exact median of a decimal array. Spark's built-in median would cast to double."""
    ordered = F.sort_array(amounts)
    size = F.size(amounts)
    return (
        F.get(ordered, F.shiftright(size - 1, 1))
        + F.get(ordered, F.shiftright(size, 1))
    ) * Decimal("0.5")
