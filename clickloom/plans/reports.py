"""Standard reports over the trailing month relative to an anchor timestamp.

If the data directory contains a snapshot for that anchor, reports read it instead of the event table,
so results remain stable until the snapshot is refreshed or dropped.
"""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.measures import cast_decimals_to_double
from clickloom.functions.times import DEFAULT_ANCHOR
from clickloom.operators import reports
from clickloom.operators.relational import union_all
from clickloom.plans.maintenance import upsert_ad_events
from clickloom.schema import AD_EVENTS, CAMPAIGNS, USERS
from clickloom.sources.scratch import materialize, temporary_tables
from clickloom.sources.store import Store
from clickloom.sources.tables import copy_missing, read_table, read_tables

SNAPSHOT = "ad_events_latest"
_SNAPSHOT_ANCHOR = "snapshot_anchor"


def trailing_month(
    spark: SparkSession, data_dir: str, anchor: datetime = DEFAULT_ANCHOR
) -> DataFrame:
    """Return the events from one calendar month before the anchor onwards."""
    return cast_decimals_to_double(_read_trailing_month(spark, data_dir, anchor))


def snapshot_latest(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    anchor: datetime = DEFAULT_ANCHOR,
) -> DataFrame:
    """Write the trailing month of events to ``ad_events_latest``, overwriting any existing snapshot."""
    store = Store(spark, destination)
    with store.transaction():
        store.export(SNAPSHOT, _read_trailing_month(spark, data_dir, anchor))
        store.progress[_SNAPSHOT_ANCHOR] = anchor.isoformat()
    return cast_decimals_to_double(store.read(SNAPSHOT))


def drop_snapshot(spark: SparkSession, destination: str) -> None:
    """Drop the stored snapshot without modifying the event table."""
    Store(spark, destination).drop(SNAPSHOT)


def campaign_performance(
    spark: SparkSession, data_dir: str, anchor: datetime = DEFAULT_ANCHOR, k: int = 5
) -> DataFrame:
    """Return the top ``k`` campaigns by click-through rate."""
    return reports.campaign_performance(_read_recent_events(spark, data_dir, anchor), k)


def advertiser_spending(
    spark: SparkSession, data_dir: str, anchor: datetime = DEFAULT_ANCHOR, k: int = 5
) -> DataFrame:
    """Return the top ``k`` advertisers by spend."""
    campaigns_df = read_table(spark, data_dir, CAMPAIGNS)
    return cast_decimals_to_double(
        reports.advertiser_spending(
            _read_recent_events(spark, data_dir, anchor), campaigns_df, k
        )
    )


def cost_efficiency(
    spark: SparkSession, data_dir: str, anchor: datetime = DEFAULT_ANCHOR
) -> DataFrame:
    """Compare the mean cost per click and per thousand impressions across target locations."""
    return reports.cost_efficiency(
        _read_recent_events(spark, data_dir, anchor),
        read_table(spark, data_dir, CAMPAIGNS),
    )


def regional_analysis(
    spark: SparkSession, data_dir: str, anchor: datetime = DEFAULT_ANCHOR
) -> DataFrame:
    """Rank user locations by revenue."""
    users_df = read_table(spark, data_dir, USERS)
    return cast_decimals_to_double(
        reports.regional_analysis(
            _read_recent_events(spark, data_dir, anchor), users_df
        )
    )


def user_engagement(
    spark: SparkSession, data_dir: str, anchor: datetime = DEFAULT_ANCHOR, k: int = 10
) -> DataFrame:
    """Return the top ``k`` users by click count."""
    return reports.user_engagement(_read_recent_events(spark, data_dir, anchor), k)


def budget_consumption(
    spark: SparkSession,
    data_dir: str,
    anchor: datetime = DEFAULT_ANCHOR,
    threshold: Decimal = reports.BUDGET_WARNING_THRESHOLD,
) -> DataFrame:
    """Return campaigns whose trailing-month spend, as a share of total budget, exceeds ``threshold``."""
    campaigns_df = read_table(spark, data_dir, CAMPAIGNS)
    return cast_decimals_to_double(
        reports.budget_consumption(
            _read_recent_events(spark, data_dir, anchor), campaigns_df, threshold
        )
    )


def device_performance(
    spark: SparkSession, data_dir: str, anchor: datetime = DEFAULT_ANCHOR
) -> DataFrame:
    """Compare click-through rates across devices."""
    return reports.device_performance(_read_recent_events(spark, data_dir, anchor))


def report_suite(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    anchor: datetime = DEFAULT_ANCHOR,
) -> DataFrame:
    """Run all seven reports on the same snapshot and commit them atomically, one table per report.

    Returns the union of all published reports.
    """
    campaigns_df, users_df = read_tables(spark, data_dir, CAMPAIGNS, USERS)
    store = Store(spark, destination)
    recent_events_df = _read_recent_events(spark, data_dir, anchor)
    with temporary_tables(spark), store.transaction():
        campaign_totals_df, user_totals_df, device_totals_df = (
            reports.totals_by_each_key(
                recent_events_df, "campaign_id", "user_id", "device"
            )
        )
        report_dfs = {
            "campaign_performance": reports.campaign_performance(campaign_totals_df),
            "cost_efficiency": reports.cost_efficiency(
                campaign_totals_df, campaigns_df
            ),
            "advertiser_spending": reports.advertiser_spending(
                campaign_totals_df, campaigns_df
            ),
            "regional_analysis": reports.regional_analysis(user_totals_df, users_df),
            "user_engagement": reports.user_engagement(user_totals_df),
            "budget_consumption": reports.budget_consumption(
                campaign_totals_df, campaigns_df
            ),
            "device_performance": reports.device_performance(device_totals_df),
        }
        for name, report_df in report_dfs.items():
            store.export(name, cast_decimals_to_double(report_df))
    return _union_reports({name: store.read(name) for name in report_dfs})


def report_from_snapshot(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    anchor: datetime = DEFAULT_ANCHOR,
) -> DataFrame:
    """Run the reports on snapshots taken before (``kept``) and after (``renewed``) upserting the event feed.

    Works on copies of the tables in the destination, and drops the snapshot at the end.
    """
    store = Store(spark, destination)
    copy_missing(store, data_dir, CAMPAIGNS, USERS, AD_EVENTS)

    def run_reports(stage: str) -> DataFrame:
        return materialize(
            report_suite(spark, store.root, store.root, anchor).select(
                F.lit(stage).alias("stage"), "*"
            )
        )

    try:
        snapshot_latest(spark, store.root, store.root, anchor)
        upsert_ad_events(spark, data_dir, store.root)
        before_refresh_df = run_reports("kept")
        snapshot_latest(spark, store.root, store.root, anchor)
        return before_refresh_df.union(run_reports("renewed"))
    finally:
        drop_snapshot(spark, store.root)


def reports_ignoring_case(
    spark: SparkSession, data_dir: str, anchor: datetime = DEFAULT_ANCHOR
) -> DataFrame:
    """Run the four reports with string keys using case- and accent-insensitive grouping."""
    campaigns_df, users_df = read_tables(spark, data_dir, CAMPAIGNS, USERS)
    recent_events_df = _read_recent_events(spark, data_dir, anchor)
    campaign_totals_df, user_totals_df, device_totals_df = reports.totals_by_each_key(
        recent_events_df, "campaign_id", "user_id", "device"
    )
    return _union_reports(
        {
            "advertiser_spending": reports.advertiser_spending(
                campaign_totals_df, campaigns_df, ignore_case=True
            ),
            "cost_efficiency": reports.cost_efficiency(
                campaign_totals_df, campaigns_df, ignore_case=True
            ),
            "regional_analysis": reports.regional_analysis(
                user_totals_df, users_df, ignore_case=True
            ),
            "device_performance": reports.device_performance(
                device_totals_df, ignore_case=True
            ),
        }
    )


def read_snapshot(store: Store, anchor: datetime) -> DataFrame | None:
    """Return the stored snapshot for this anchor, or None if there is none."""
    is_current = (
        SNAPSHOT in store and store.progress.get(_SNAPSHOT_ANCHOR) == anchor.isoformat()
    )
    return store.read(SNAPSHOT) if is_current else None


def _read_recent_events(
    spark: SparkSession, data_dir: str, anchor: datetime
) -> DataFrame:
    return read_snapshot(Store(spark, data_dir), anchor) or _read_trailing_month(
        spark, data_dir, anchor
    )


def _read_trailing_month(
    spark: SparkSession, data_dir: str, anchor: datetime
) -> DataFrame:
    return reports.trailing_months(
        read_table(spark, data_dir, AD_EVENTS), anchor
    ).select(*AD_EVENTS.columns)


def _union_reports(report_dfs: dict[str, DataFrame]) -> DataFrame:
    """Union reports under a common schema. Each must have a grouping key and one or two metrics."""

    def align_schema(name: str, report_df: DataFrame) -> DataFrame:
        key_col, metric_col, *extra_cols = report_df.columns
        return report_df.select(
            F.lit(name).alias("report"),
            F.col(key_col).cast("string").alias("group_key"),
            F.col(metric_col).cast("double").alias("metric"),
            (F.col(extra_cols[0]) if extra_cols else F.lit(None))
            .cast("double")
            .alias("second_metric"),
        )

    return union_all(
        align_schema(name, report_df) for name, report_df in report_dfs.items()
    )
