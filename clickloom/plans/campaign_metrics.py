"""Trailing-month metrics that underlie the reports, for all campaigns rather than only the top k."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.measures import cast_decimals_to_double
from clickloom.functions.times import DEFAULT_ANCHOR
from clickloom.operators import reports
from clickloom.schema import AD_EVENTS
from clickloom.sources.tables import read_table


def campaign_totals(
    spark: SparkSession, data_dir: str, anchor: datetime = DEFAULT_ANCHOR
) -> DataFrame:
    """Return each campaign's impressions, clicks, spending, revenue, click-through rate, CPC and CPM."""
    recent_events = reports.trailing_months(
        read_table(spark, data_dir, AD_EVENTS), anchor
    )
    return cast_decimals_to_double(reports.campaign_totals(recent_events))


def impressions_by_campaign(
    spark: SparkSession, data_dir: str, anchor: datetime = DEFAULT_ANCHOR
) -> DataFrame:
    """Count each campaign's impressions."""
    return campaign_totals(spark, data_dir, anchor).select(
        "campaign_id", "total_impressions"
    )


def spend_by_campaign(
    spark: SparkSession, data_dir: str, anchor: datetime = DEFAULT_ANCHOR
) -> DataFrame:
    """Sum each campaign's spending across all impressions, clicked or not."""
    return campaign_totals(spark, data_dir, anchor).select(
        "campaign_id", "total_spending"
    )


def clicks_by_campaign(
    spark: SparkSession, data_dir: str, anchor: datetime = DEFAULT_ANCHOR
) -> DataFrame:
    """Count clicks for each campaign with at least one click."""
    return _clicked_campaign_totals(spark, data_dir, anchor).select(
        "campaign_id", "total_clicks"
    )


def ctr_by_campaign(
    spark: SparkSession, data_dir: str, anchor: datetime = DEFAULT_ANCHOR
) -> DataFrame:
    """Return the click-through rate for each campaign with at least one click."""
    return _clicked_campaign_totals(spark, data_dir, anchor).select(
        "campaign_id", "click_through_rate"
    )


def campaign_cpc_cpm(
    spark: SparkSession, data_dir: str, anchor: datetime = DEFAULT_ANCHOR
) -> DataFrame:
    """Return the cost per click and per thousand impressions for each campaign with at least one click."""
    return _clicked_campaign_totals(spark, data_dir, anchor).select(
        "campaign_id", "cpc", "cpm"
    )


def _clicked_campaign_totals(
    spark: SparkSession, data_dir: str, anchor: datetime
) -> DataFrame:
    return campaign_totals(spark, data_dir, anchor).where("total_clicks > 0")
