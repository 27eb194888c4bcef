"""The seven standard reports and their underlying aggregations.

Each report takes the events to report on, usually from :func:`trailing_months`. Events are aggregated
by id before any join, so joins see one row per campaign or user regardless of skew. Top-k ties are
broken by ascending key. With ``ignore_case``, names that differ only in case or accents are grouped
under the spelling that sorts first. Reports that run together can share one scan of the events:
each also accepts the matching output of :func:`totals_by_each_key` instead of the events.
"""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions import measures
from clickloom.functions.measures import TOTAL_COLUMNS, sum_columns
from clickloom.functions.text import fold_case_and_accents
from clickloom.functions.times import timestamp_ntz_literal, subtract_months
from clickloom.sources.scratch import materialize

# A campaign is reported when its spending exceeds this fraction of its budget.
BUDGET_WARNING_THRESHOLD = Decimal("0.8")


def events_since(events: DataFrame, start: datetime) -> DataFrame:
    """Return events at or after ``start``, pruning earlier partitions if they are partitioned by date."""
    if "event_date" in events.columns:
        events = events.where(F.col("event_date") >= start.date())
    return events.where(F.col("event_ts") >= timestamp_ntz_literal(start))


def events_before(events: DataFrame, end: datetime) -> DataFrame:
    """Return events strictly before ``end``, pruning later partitions if they are partitioned by date."""
    if "event_date" in events.columns:
        events = events.where(F.col("event_date") <= end.date())
    return events.where(F.col("event_ts") < timestamp_ntz_literal(end))


def trailing_months(events: DataFrame, anchor: datetime, months: int = 1) -> DataFrame:
    """Return events from ``months`` calendar months before ``anchor`` onwards. There is no upper bound."""
    return events_since(events, subtract_months(anchor, months))


def filter_identified_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null ``user_id`` and ``campaign_id``."""
    return events.where(F.col("user_id").isNotNull() & F.col("campaign_id").isNotNull())


def totals(events: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate impressions, clicks, spending and revenue per group. Spark prunes unused aggregates."""
    return (
        events.select(*keys, *TOTAL_COLUMNS)
        if _is_aggregated(events)
        else events.groupBy(*keys).agg(*_measure_columns())
    )


def totals_by_each_key(events: DataFrame, *keys: str) -> list[DataFrame]:
    """Compute :func:`totals` separately for each of ``keys`` in a single pass and materialize the result."""
    grouping_sets = events.groupingSets([[key] for key in keys], *keys)
    grouped_by = F.coalesce(*(F.when(F.grouping(key) == 0, key) for key in keys)).alias(
        "grouped_by"
    )
    materialized = materialize(grouping_sets.agg(*_measure_columns(), grouped_by))
    return [
        materialized.where(F.col("grouped_by") == key).select(key, *TOTAL_COLUMNS)
        for key in keys
    ]


def totals_by_campaign(events: DataFrame, *extra_keys: str | Column) -> DataFrame:
    return totals(
        events.where(F.col("campaign_id").isNotNull()), "campaign_id", *extra_keys
    )


def campaign_totals(events: DataFrame) -> DataFrame:
    """Return each campaign's totals, CTR, CPC and CPM. All three rates are null for campaigns without clicks."""
    rates = {
        "click_through_rate": measures.click_through_rate(),
        "cpc": measures.cost_per_click(),
        "cpm": measures.cost_per_mille(),
    }
    has_clicks = F.col("total_clicks") > 0
    return totals_by_campaign(events).withColumns(
        {name: F.when(has_clicks, rate) for name, rate in rates.items()}
    )


def clicked_campaign_totals(events: DataFrame) -> DataFrame:
    """Return :func:`campaign_totals` for campaigns with at least one click."""
    return campaign_totals(events).where(F.col("total_clicks") > 0)


def campaign_performance(events: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` campaigns by click-through rate, with no minimum impression count."""
    rates = clicked_campaign_totals(events).select("campaign_id", "click_through_rate")
    return rates.orderBy(F.desc("click_through_rate"), "campaign_id").limit(k)


def advertiser_spending(
    events: DataFrame, campaigns: DataFrame, k: int = 5, ignore_case: bool = False
) -> DataFrame:
    """Return the top ``k`` advertisers by total spending across their campaigns."""
    campaign_spending = totals_by_campaign(events).join(campaigns, "campaign_id")
    by_advertiser = _sum_by_name(
        campaign_spending, "advertiser_name", ["total_spending"], ignore_case
    )
    return by_advertiser.orderBy(F.desc("total_spending"), "advertiser_name").limit(k)


def cost_efficiency(
    events: DataFrame, campaigns: DataFrame, ignore_case: bool = False
) -> DataFrame:
    """Return the unweighted mean CPC and CPM of campaigns with clicks by target location, lowest CPC first."""
    costs = (
        clicked_campaign_totals(events)
        .join(campaigns, "campaign_id")
        .withColumn("campaigns", F.lit(1))
    )
    return (
        _sum_by_name(costs, "target_location", ["cpc", "cpm", "campaigns"], ignore_case)
        .select(
            "target_location",
            measures.safe_divide("cpc", "campaigns").alias("avg_cpc"),
            measures.safe_divide("cpm", "campaigns").alias("avg_cpm"),
        )
        .orderBy("avg_cpc", F.desc("avg_cpm"), "target_location")
    )


def regional_analysis(
    events: DataFrame, users: DataFrame, ignore_case: bool = False
) -> DataFrame:
    """Return revenue by the location of the user who saw the ad, highest first."""
    user_revenue = totals(events, "user_id").join(users, "user_id")
    by_location = _sum_by_name(
        user_revenue, "user_location", ["total_revenue"], ignore_case
    )
    return by_location.orderBy(F.desc("total_revenue"), "user_location")


def user_engagement(events: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` users by click count. Clicks with a null ``user_id`` are ranked as one group."""
    clicked = events.where(
        "total_clicks > 0" if _is_aggregated(events) else "was_clicked"
    )
    click_counts = totals(clicked, "user_id").select("user_id", "total_clicks")
    return click_counts.orderBy(
        F.desc("total_clicks"), F.asc_nulls_last("user_id")
    ).limit(k)


def budget_consumption(
    events: DataFrame,
    campaigns: DataFrame,
    threshold: Decimal = BUDGET_WARNING_THRESHOLD,
) -> DataFrame:
    """Return campaigns whose spending in ``events`` is strictly above ``threshold`` times their total budget."""
    return (
        totals_by_campaign(events)
        .join(campaigns, "campaign_id")
        .where(F.col("total_spending") > F.col("budget") * threshold)
        .select("campaign_id", "total_spending", "budget")
    )


def device_performance(events: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Return the click-through rate of each device with at least one click."""
    by_device = _sum_by_name(
        totals(events, "device"),
        "device",
        ["total_impressions", "total_clicks"],
        ignore_case,
    )
    return by_device.where(F.col("total_clicks") > 0).select(
        "device", measures.click_through_rate().alias("click_through_rate")
    )


def _measure_columns() -> list[Column]:
    return [
        measures.impressions(),
        measures.clicks(),
        measures.spending(),
        measures.revenue(),
    ]


def _is_aggregated(df: DataFrame) -> bool:
    return "total_impressions" in df.columns


def _sum_by_name(
    df: DataFrame, key: str, columns: list[str], ignore_case: bool
) -> DataFrame:
    """Sum ``columns`` by ``key``. Exact matches are aggregated first, so the slow collation runs once per spelling."""
    by_spelling = df.groupBy(key).agg(*sum_columns(*columns))
    if not ignore_case:
        return by_spelling
    merged = by_spelling.groupBy(fold_case_and_accents(key).alias("folded")).agg(
        F.min(key).alias(key), *sum_columns(*columns)
    )
    return merged.drop("folded")
