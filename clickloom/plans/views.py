"""Expose the tables as temporary views for ad hoc Spark SQL queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.times import DEFAULT_ANCHOR
from clickloom.operators.reports import trailing_months
from clickloom.plans.reports import SNAPSHOT, read_snapshot
from clickloom.schema import AD_EVENTS, STORED_TABLES
from clickloom.sources.store import Store
from clickloom.sources.tables import read_tables

# Pre-aggregate clicks by user and campaign to limit fan-out when joining very active users to their interests.
CLICKS_BY_ADVERTISER_AND_INTEREST = """
    WITH clicks AS (
        SELECT user_id, campaign_id, count(*) AS clicks, sum(ad_revenue) AS revenue
        FROM ad_events_latest
        WHERE was_clicked
        GROUP BY user_id, campaign_id
    )
    SELECT advertiser_name,
           interest,
           sum(clicks) AS total_clicks,
           count(DISTINCT user_id) AS clicking_users,
           CAST(sum(revenue) AS DOUBLE) AS total_revenue
    FROM clicks
    JOIN users USING (user_id)
    JOIN campaigns USING (campaign_id)
    JOIN user_interests USING (user_id)
    WHERE age BETWEEN :min_age AND :max_age
    GROUP BY advertiser_name, interest
"""


def register_views(
    spark: SparkSession, data_dir: str, anchor: datetime = DEFAULT_ANCHOR
) -> None:
    """Register views for the four tables and ``ad_events_latest`` (the snapshot, or else the trailing month)."""
    for table, df in zip(STORED_TABLES, read_tables(spark, data_dir, *STORED_TABLES)):
        df.createOrReplaceTempView(table.name)
        if table is AD_EVENTS:
            recent_events_df = read_snapshot(
                Store(spark, data_dir), anchor
            ) or trailing_months(df, anchor)
            recent_events_df.select(*table.columns).createOrReplaceTempView(SNAPSHOT)


def run_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str,
    parameters: dict | None = None,
    anchor: datetime = DEFAULT_ANCHOR,
) -> DataFrame:
    """Register the views and run a SQL statement, binding ``parameters`` to its ``:name`` placeholders."""
    register_views(spark, data_dir, anchor)
    return spark.sql(statement, args=parameters)


def clicks_by_advertiser_and_interest(
    spark: SparkSession,
    data_dir: str,
    anchor: datetime = DEFAULT_ANCHOR,
    min_age: int = 25,
    max_age: int = 34,
) -> DataFrame:
    """Aggregate clicks by advertiser and interest for users in an age range, using a predefined query."""
    age_params = {"min_age": min_age, "max_age": max_age}
    return run_sql(
        spark, data_dir, CLICKS_BY_ADVERTISER_AND_INTEREST, age_params, anchor
    )
