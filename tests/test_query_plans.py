"""Tests for physical plan properties that affect scalability."""

import re

import pytest

from clickloom.analytics import advertisers, behaviour, fraud
from clickloom.operators import admission, merge, profiles
from clickloom.operators.normalize import EVENT_FEED, parse_valid_rows
from clickloom.plans import reports
from clickloom.schema import AD_EVENTS, CAMPAIGNS, RAW_AD_EVENTS, USERS
from clickloom.session import setting
from clickloom.sources.scratch import materialize
from clickloom.sources.store import Store
from clickloom.sources.tables import copy_missing, read_table, read_tables

COLUMNS_READ = {
    reports.campaign_performance: {"campaign_id", "was_clicked"},
    reports.advertiser_spending: {"campaign_id", "ad_cost"},
    reports.cost_efficiency: {"campaign_id", "ad_cost", "was_clicked"},
    reports.regional_analysis: {"user_id", "ad_revenue"},
    reports.user_engagement: {"user_id", "was_clicked"},
    reports.budget_consumption: {"campaign_id", "ad_cost"},
    reports.device_performance: {"device", "was_clicked"},
}


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def large_tables(spark):
    """Simulate large tables by disabling automatic broadcast joins and lowering the AQE skew join thresholds."""
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.adaptive.forceOptimizeSkewedJoin", "false"),
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 100
        ),
        setting(spark, "spark.sql.adaptive.skewJoin.skewedPartitionFactor", 1.5),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", 100),
    ):
        yield


@pytest.mark.parametrize("report", COLUMNS_READ, ids=lambda report: report.__name__)
def test_report_scans_events_once_with_column_pruning(spark, sample_dir, report):
    [scan] = [
        line
        for line in get_physical_plan(report(spark, sample_dir)).splitlines()
        if re.search("Scan.*event_ts", line)
    ]
    assert set(re.findall(r"(\w+)#", scan.split("]")[0])) == COLUMNS_READ[report] | {
        "event_ts"
    }
    assert "event_ts" in scan.split("PushedFilters")[1]


@pytest.mark.parametrize(
    "report",
    [
        reports.campaign_performance,
        reports.advertiser_spending,
        reports.user_engagement,
    ],
)
def test_top_n_report_avoids_global_sort(spark, sample_dir, report):
    plan = get_physical_plan(report(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_reports_prune_partitions_before_reporting_window(spark, awkward_dir, tmp_path):
    copy_missing(Store(spark, tmp_path), awkward_dir, AD_EVENTS)
    plan = get_physical_plan(reports.device_performance(spark, tmp_path))
    assert re.search(r"PartitionFilters: \[[^\]]*event_date#\d+ >= 2024-11-30", plan)


def test_filters_do_not_duplicate_parsing_expressions(spark, sample_dir):
    parsed_df = parse_valid_rows(
        read_table(spark, sample_dir, RAW_AD_EVENTS), EVENT_FEED
    ).where("ad_cost > 0")
    plan = get_physical_plan(parsed_df)
    assert sum("RLIKE" in line for line in plan.splitlines()) == 1
    assert "Python" not in plan


def test_top_n_per_group_applies_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_physical_plan(advertisers.top_advertisers_per_location(spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "job", [behaviour.user_sessions, fraud.double_fired_impressions]
)
def test_window_jobs_shuffle_once_without_hot_keys(spark, large_dir, job):
    assert get_physical_plan(job(spark, large_dir)).count("Exchange") == 1


def test_row_level_joins_split_skewed_partitions(spark, awkward_dir, large_tables):
    events, campaigns, users = read_tables(
        spark, awkward_dir, AD_EVENTS, CAMPAIGNS, USERS
    )
    wide_df = profiles.wide_events(materialize(events.repartition(8)), campaigns, users)
    wide_df.collect()
    assert get_physical_plan(wide_df).count("Join(skew=true)") == 2


def test_duplicate_detection_uses_skew_join_for_hot_keys(
    spark, awkward_dir, large_tables
):
    feed, events = read_tables(spark, awkward_dir, RAW_AD_EVENTS, AD_EVENTS)
    validated_df = materialize(admission.validate_feed(feed.repartition(4), EVENT_FEED))
    flagged_df = admission.enforce_constraints(
        validated_df, admission.PrimaryKey(AD_EVENTS.key, events)
    )
    flagged_df.collect()
    assert "Join(skew=true)" in get_physical_plan(flagged_df)


def test_stored_events_are_filtered_before_shuffle(spark, awkward_dir, large_tables):
    feed, events = read_tables(spark, awkward_dir, RAW_AD_EVENTS, AD_EVENTS)
    target_df = materialize(events)
    source_df = materialize(parse_valid_rows(feed, EVENT_FEED))
    folder = target_df.inputFiles()[0].split("/")[-2]
    key_violations_df = admission.PrimaryKey(AD_EVENTS.key, target_df).offending_keys(
        source_df
    )
    for result in (
        key_violations_df,
        merge.detect_changes(target_df, source_df, AD_EVENTS),
    ):
        with setting(spark, "spark.sql.maxMetadataStringLength", 1000):
            plan_above_scan, _ = get_physical_plan(result).split(folder)
        assert "BroadcastHashJoin" in plan_above_scan.rpartition("Exchange")[2]


def test_merge_shuffles_only_candidate_target_rows(spark, awkward_dir, large_tables):
    events = read_table(spark, awkward_dir, AD_EVENTS)
    target_df = materialize(events)
    changes_df = materialize(events.limit(5).selectExpr("*", "'updated' AS outcome"))
    folder = target_df.inputFiles()[0].split("/")[-2]
    for result in (
        merge.overlay(target_df, changes_df, AD_EVENTS.key),
        merge.with_merge_outcome(target_df, changes_df, AD_EVENTS),
    ):
        with setting(spark, "spark.sql.maxMetadataStringLength", 1000):
            *plans_above_scans, _ = get_physical_plan(result).split(folder)
        assert plans_above_scans and all(
            "BroadcastHashJoin" in plan.rpartition("Exchange")[2]
            for plan in plans_above_scans
        )


def test_combined_reports_share_single_event_scan(spark, sample_dir, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr("clickloom.operators.reports.materialize", materialize_spy)
    result = reports.reports_ignoring_case(spark, sample_dir)
    assert not any("ad_events" in path for path in result.inputFiles())
    reports.report_suite(spark, sample_dir)
    assert [get_physical_plan(df).count("FileScan") for df in materialized_dfs] == [
        1,
        1,
    ]
