"""Incremental runs must produce the same result as a single run over all input. Invalid values are synthetic."""

import json
from datetime import datetime
from decimal import Decimal

import duckdb
import pytest

from clickloom.plans import (
    daily_metrics,
    exports,
    history,
    maintenance,
    recovery,
    reports,
    views,
)
from clickloom.schema import AD_EVENTS, STORED_TABLES
from clickloom.sources.store import Store
from clickloom.sources.tables import append_rows, copy_missing, read_table
from tests.builders import (
    TABLES,
    as_feed_row,
    campaign,
    event,
    user,
    write_file,
    write_tables,
)
from tests.compare import assert_same_rows, collect_sorted

PARENT_TABLES = {"users": [user(1), user(2)], "campaigns": [campaign(1)]}


def december_ts(day: int) -> datetime:
    return datetime(2024, 12, day, 12, 0, 0, 123456)


@pytest.mark.parametrize("append_first", [True, False])
def test_daily_metrics_count_appended_event_once(spark, tmp_path, append_first):
    feed = [as_feed_row(1, event(3, event_ts=december_ts(2)))]
    existing_events = [
        event(1, event_ts=december_ts(1)),
        event(2, event_ts=december_ts(2)),
    ]
    data_dir = write_tables(tmp_path, ad_events=existing_events, **PARENT_TABLES)
    copy_missing(Store(spark, data_dir), data_dir, AD_EVENTS)

    def refresh_metrics():
        summary = daily_metrics.refresh_daily_metrics(spark, data_dir, data_dir)
        return [
            row[1:]
            for row in collect_sorted(
                summary, "event_date", "total_impressions", "added_impressions"
            )
        ]

    if not append_first:
        write_file(tmp_path / "raw_ad_events.parquet", TABLES["raw_ad_events"], feed)
    assert refresh_metrics() == [(1, 0), (1, 0) if append_first else (2, 1)]
    first_day_folders = Store(spark, data_dir).folders(
        daily_metrics.DAILY_METRICS, [december_ts(1).date()]
    )
    write_file(tmp_path / "raw_ad_events.parquet", TABLES["raw_ad_events"], feed)
    maintenance.table_append(spark, data_dir, data_dir, parents=False)
    assert refresh_metrics() == [(1, 0), (2, 0)]
    assert (
        Store(spark, data_dir).folders(
            daily_metrics.DAILY_METRICS, [december_ts(1).date()]
        )
        == first_day_folders
    )


def test_incremental_campaign_history_matches_full_load(spark, tmp_path):
    changes = [(1, 20), (1, 30), (2, 5), (1, 30), (1, 40), (2, 6), (3, 1), (1, 20)]
    feed = [
        as_feed_row(n, campaign(key, budget=Decimal(budget)), december_ts(n + 1))
        for n, (key, budget) in enumerate(changes)
    ]

    def build_history(run_name, rows, destination):
        data_dir = write_tables(
            tmp_path / run_name,
            campaigns=[campaign(1), campaign(4)],
            raw_campaigns=rows,
        )
        return history.campaign_history(spark, data_dir, tmp_path / destination)

    build_history("first", feed[:3], "stepwise")
    incremental_df = build_history("second", feed[:1] + feed[3:], "stepwise")
    full_load_df = build_history("both", feed, "at_once")
    assert_same_rows(incremental_df, full_load_df)
    budgets = collect_sorted(
        incremental_df.where("campaign_id = 1"), "version_no", "budget"
    )
    assert budgets == [(1, 10), (2, 20), (3, 30), (4, 40), (5, 20)]


def test_quarantine_retains_earlier_rejects_without_duplicates(spark, tmp_path):
    for invalid_budget in ("lots", "plenty", "plenty"):
        data_dir = write_tables(
            tmp_path / invalid_budget,
            raw_campaigns=[as_feed_row(1, campaign(1), budget=invalid_budget)],
        )
        maintenance.upsert_campaigns(spark, data_dir, tmp_path / "out")
    rejects = Store(spark, tmp_path / "out").read("rejected_campaigns").collect()
    assert sorted(json.loads(row.content)["budget"] for row in rejects) == [
        "lots",
        "plenty",
    ]


def test_quarantine_retry_recovers_events_unchanged_and_is_idempotent(spark, tmp_path):
    orphan_events = [
        event(1, user_id=3, event_ts=december_ts(1), ad_cost=Decimal("0.1234")),
        event(2, user_id=9, campaign_id=9),
    ]
    feeds = {
        "raw_ad_events": [as_feed_row(*row) for row in enumerate(orphan_events)],
        "raw_users": [as_feed_row(1, user(3))],
    }
    data_dir = write_tables(tmp_path / "in", **PARENT_TABLES, **feeds)
    output_dir = tmp_path / "out"
    result = recovery.retry_quarantined_events(spark, data_dir, output_dir)
    assert collect_sorted(result, "user_id", "outcome") == [
        (3, "recovered"),
        (9, "no_user_or_campaign"),
    ]
    store_before = Store(spark, output_dir)
    assert collect_sorted(store_before.read("ad_events"), *AD_EVENTS.columns) == [
        tuple(orphan_events[0].values())
    ]

    assert collect_sorted(recovery.retry_quarantine(spark, output_dir), "outcome") == [
        ("no_user_or_campaign",)
    ]
    assert all(
        Store(spark, output_dir).folders(name) == store_before.folders(name)
        for name in ("ad_events", "rejected_ad_events")
    )


def test_cascade_delete_rewrites_only_affected_partitions(spark, tmp_path):
    events = [
        event(1, event_ts=december_ts(1)),
        event(2, event_ts=december_ts(2)),
        event(3, event_ts=december_ts(2), user_id=2),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        ad_events=events,
        delete_requests=[{"user_id": 2}],
        **PARENT_TABLES,
    )
    store_before = Store(spark, tmp_path / "out")
    copy_missing(store_before, data_dir, *STORED_TABLES)
    maintenance.cascade_delete(spark, data_dir, store_before.root)
    store_after = Store(spark, store_before.root)
    files = sorted((tmp_path / "out" / "ad_events").rglob("*"))
    assert store_after.read("ad_events").count() == 2
    assert store_after.folders(
        "ad_events", [december_ts(1).date()]
    ) == store_before.folders("ad_events", [december_ts(1).date()])
    assert store_after.folders("campaigns") == store_before.folders("campaigns")
    maintenance.cascade_delete(spark, data_dir, store_before.root)
    assert sorted((tmp_path / "out" / "ad_events").rglob("*")) == files


def test_external_readers_see_no_duplicates_after_repeated_exports(spark, tmp_path):
    events = [event(1), event(2, event_ts=december_ts(2))]
    output_dir = tmp_path / "out"
    data_dir = write_tables(tmp_path / "in", ad_events=events, **PARENT_TABLES)
    for job in 2 * (
        exports.export_wide_events,
        exports.user_engagement_documents,
        reports.report_suite,
    ):
        job(spark, data_dir, output_dir)
    for name, file_format, expected_count in (
        ("wide_events", "parquet", 2),
        ("user_engagement_documents", "json", 2),
        ("regional_analysis", "parquet", 1),
    ):
        assert (
            spark.read.load(str(output_dir / name), file_format).count()
            == expected_count
        )
        assert duckdb.sql(
            f"SELECT count(*) FROM '{output_dir / name}/**/*.{file_format}'"
        ).fetchall() == [(expected_count,)]


def test_reports_and_sql_read_snapshot_when_anchor_matches(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", ad_events=[event(1), event(2)], **PARENT_TABLES
    )
    copy_missing(Store(spark, data_dir), data_dir, AD_EVENTS)
    reports.snapshot_latest(spark, data_dir, data_dir)
    new_events = read_table(
        spark, write_tables(tmp_path / "later", ad_events=[event(3)]), AD_EVENTS
    )
    append_rows(Store(spark, data_dir), AD_EVENTS, new_events)

    report = reports.advertiser_spending(spark, data_dir)
    assert collect_sorted(report) == [("Alder", 2.0)] and not any(
        "/ad_events/" in path for path in report.inputFiles()
    )
    assert collect_sorted(
        views.run_sql(spark, data_dir, "SELECT count(*) FROM ad_events_latest")
    ) == [(2,)]
    assert collect_sorted(
        reports.advertiser_spending(spark, data_dir, anchor=december_ts(31))
    ) == [("Alder", 3.0)]
    reports.drop_snapshot(spark, data_dir)
    assert collect_sorted(reports.advertiser_spending(spark, data_dir)) == [
        ("Alder", 3.0)
    ]
    assert not (tmp_path / "in" / reports.SNAPSHOT).exists()
