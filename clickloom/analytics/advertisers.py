"""Advertiser rankings by month and location, and a backfill of the daily top-advertiser report."""

from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickloom.functions.measures import (
    cast_decimals_to_double,
    safe_divide,
    sum_columns,
)
from clickloom.functions.times import DEFAULT_ANCHOR, event_date
from clickloom.operators.relational import top_k_per_group
from clickloom.operators.reports import totals, totals_by_campaign, trailing_months
from clickloom.operators.sequences import Sequences, remaining_sum, running_sum
from clickloom.schema import AD_EVENTS, CAMPAIGNS, USERS
from clickloom.sources.partitions import merge_partitions
from clickloom.sources.scratch import materialize, temporary_tables
from clickloom.sources.store import Store
from clickloom.sources.tables import read_tables

SPENDING_HISTORY_TABLE = "advertiser_spending_by_date"


def advertiser_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each advertiser's monthly return on ad spend (ROAS), spend share and spend rank."""
    return cast_decimals_to_double(
        compute_monthly_roas(*read_tables(spark, data_dir, AD_EVENTS, CAMPAIGNS))
    )


def compute_monthly_roas(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute monthly ROAS, spend share and rank. Ranking runs over distinct spend amounts, so ties share a rank."""
    monthly_totals = materialize(
        totals_by_campaign(events, F.trunc(event_date(), "month").alias("month_start"))
        .join(campaigns, "campaign_id")
        .groupBy("advertiser_name", "month_start")
        .agg(
            F.count("*").alias("active_campaigns"),
            *sum_columns("total_spending", "total_revenue"),
        )
    )
    spend_levels = monthly_totals.groupBy("month_start", "total_spending").agg(
        F.count("*").alias("advertisers"), F.sum("total_spending").alias("spent")
    )
    ranked = Sequences.of(
        spend_levels, ["month_start"], ["total_spending"]
    ).with_columns(
        spent_below=running_sum("spent"),
        spent_above=remaining_sum("spent"),
        advertisers_above=remaining_sum("advertisers"),
    )
    return monthly_totals.join(ranked.rows, ["month_start", "total_spending"]).select(
        *monthly_totals.columns,
        safe_divide("total_revenue", "total_spending").alias("return_on_spend"),
        safe_divide(
            "total_spending", F.col("spent_below") + F.col("spent_above")
        ).alias("spend_share"),
        (F.col("advertisers_above") + 1).alias("spend_rank"),
    )


def top_advertisers_per_location(
    spark: SparkSession, data_dir: str, anchor: datetime = DEFAULT_ANCHOR, k: int = 5
) -> DataFrame:
    """Report the top advertisers by spend for each user location in the trailing month."""
    events, campaigns, users = read_tables(spark, data_dir, AD_EVENTS, CAMPAIGNS, USERS)
    return cast_decimals_to_double(
        rank_advertisers_by_location(
            trailing_months(events, anchor), campaigns, users, k
        )
    )


def rank_advertisers_by_location(
    events: DataFrame, campaigns: DataFrame, users: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` advertisers by spend per location, with their share of the location's total spend."""
    joined = events.join(campaigns, "campaign_id").join(users, "user_id")
    spending = materialize(
        totals(joined, "user_location", "advertiser_name").drop(
            "total_clicks", "total_revenue"
        )
    )
    location_totals = spending.groupBy("user_location").agg(
        F.sum("total_spending").alias("location_spending")
    )
    return (
        _get_top_spenders(spending, "user_location", k)
        .join(location_totals, "user_location")
        .select(
            "user_location",
            "spend_rank",
            "advertiser_name",
            "total_spending",
            "total_impressions",
            safe_divide("total_spending", "location_spending").alias("location_share"),
        )
    )


def advertiser_spending_backfill(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    report_time: time = DEFAULT_ANCHOR.time(),
    k: int = 5,
) -> DataFrame:
    """Backfill the top-advertiser report for every date with events, overwriting those date partitions."""
    store = Store(spark, destination)
    with temporary_tables(spark):
        rankings = materialize(
            rank_advertisers_by_day(
                *read_tables(spark, data_dir, AD_EVENTS, CAMPAIGNS), report_time, k
            )
        )
        merge_partitions(
            store,
            SPENDING_HISTORY_TABLE,
            rankings,
            "report_date",
            lambda existing: rankings,
        )
    return cast_decimals_to_double(store.read(SPENDING_HISTORY_TABLE))


def rank_advertisers_by_day(
    events: DataFrame, campaigns: DataFrame, report_time: time, k: int = 5
) -> DataFrame:
    """Return each day's top ``k`` spenders over the calendar month ending at ``report_time``, bounds inclusive.

    Each event enters the rolling window on one date and exits on another. An advertiser's total is
    therefore a running sum over at most one delta per day, which avoids re-aggregating each window.
    """
    report_offset = datetime.combine(datetime.min, report_time) - datetime.min

    def next_report_date(timestamp: Column) -> Column:
        """Return the first date whose report time is strictly after ``timestamp``."""
        return (timestamp - report_offset).cast("date") + 1

    entry_date = next_report_date(F.col("event_ts") - timedelta(microseconds=1)).alias(
        "enters"
    )
    daily_spending = materialize(
        totals_by_campaign(
            events,
            event_date(),
            entry_date,
            next_report_date(F.col("event_ts")).alias("too_late_a_start"),
        )
        .join(campaigns, "campaign_id")
        .groupBy("advertiser_name", "event_date", "enters", "too_late_a_start")
        .agg(*sum_columns("total_spending"))
    )
    # If add_months clamps to the end of a shorter month, the first window to exclude the event ends a day later.
    month_later = F.add_months("too_late_a_start", 1)
    exit_date = month_later + (
        F.dayofmonth(month_later) < F.dayofmonth("too_late_a_start")
    ).cast("int")
    deltas = (
        daily_spending.withColumn("sign", F.explode(F.lit([1, -1])))
        .groupBy(
            "advertiser_name",
            F.when(F.col("sign") > 0, F.col("enters"))
            .otherwise(exit_date)
            .alias("day"),
        )
        .agg(
            F.sum("sign").alias("entered"),
            F.sum(F.col("sign") * F.col("total_spending")).alias("added"),
        )
    )
    advertiser_window = Window.partitionBy("advertiser_name").orderBy("day")
    rolling_spending = (
        deltas.withColumns(
            {
                "present": F.sum("entered").over(advertiser_window) > 0,
                "total_spending": F.sum("added").over(advertiser_window),
                "until": F.lead("day").over(advertiser_window) - 1,
            }
        )
        .where("present")
        .withColumn("report_date", F.explode(F.sequence("day", "until")))
    )
    report_dates = daily_spending.select(
        F.col("event_date").alias("report_date")
    ).distinct()
    top_spenders = _get_top_spenders(rolling_spending, "report_date", k).join(
        report_dates, "report_date"
    )
    return top_spenders.select(
        "report_date", "spend_rank", "advertiser_name", "total_spending"
    )


def _get_top_spenders(spending: DataFrame, group_column: str, k: int) -> DataFrame:
    return top_k_per_group(
        spending,
        [group_column],
        [F.desc("total_spending"), "advertiser_name"],
        k,
        "spend_rank",
    )
