"""Tests for the persisted output and rerun behaviour of jobs that write data."""

import json
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from clickloom.analytics import advertisers
from clickloom.operators.bloom import FILTER_WORDS_CONF
from clickloom.plain_sql import load_sql
from clickloom.plans import (
    checks,
    daily_metrics,
    exports,
    maintenance,
    normalize,
    reports,
)
from clickloom.schema import AD_EVENTS, RAW_AD_EVENTS
from clickloom.session import setting
from clickloom.sources import partitions
from clickloom.sources.store import Store
from clickloom.sources.tables import copy_missing, read_table
from tests.builders import as_feed_row, campaign, event, user, write_tables
from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted


def december_ts(day: int) -> datetime:
    return datetime(2024, 12, day, 12)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write the shared test tables and raw feeds. The invalid feed values are synthetic."""
    existing_events = [event(day, event_ts=december_ts(day)) for day in (1, 2, 3)]
    return write_tables(
        tmp_path_factory.mktemp("data"),
        campaigns=[campaign(1)],
        users=[user(1), user(2)],
        user_interests=[
            {"user_id": 1, "interest": "Chess"},
            {"user_id": 2, "interest": "Pets"},
        ],
        ad_events=existing_events,
        delete_requests=[{"requested_at": december_ts(9), "user_id": 1}],
        raw_campaigns=[
            as_feed_row(1, campaign(1, budget=Decimal(99))),
            as_feed_row(2, campaign(1), budget="lots"),
        ],
        raw_users=[
            as_feed_row(1, user(1), interests="Cars,Cars," + "x" * 21),
            as_feed_row(2, user(3), age=""),
        ],
        raw_ad_events=[
            as_feed_row(1, existing_events[0]),
            as_feed_row(2, event(2, event_ts=december_ts(4))),
            as_feed_row(3, event(4, event_ts=december_ts(3))),
            as_feed_row(4, event(5, event_ts=december_ts(3), user_id=9)),
            as_feed_row(5, event(6), ad_cost="n/a"),
        ],
    )


def test_event_upsert_rewrites_only_changed_partitions(spark, data_dir, tmp_path):
    before = Store(spark, tmp_path)
    copy_missing(before, data_dir, AD_EVENTS)
    merged = maintenance.upsert_ad_events(spark, data_dir, tmp_path)

    assert collect_sorted(merged, "event_ts", "outcome") == [
        (december_ts(1), "unchanged"),
        (december_ts(3), "inserted"),
        (december_ts(3), "unchanged"),
        (december_ts(4), "updated"),
    ]
    after = Store(spark, tmp_path)
    assert after.folders("ad_events", [december_ts(1).date()]) == before.folders(
        "ad_events", [december_ts(1).date()]
    )
    assert after.folders("ad_events", [december_ts(2).date()]) == []
    assert collect_sorted(after.read("rejected_ad_events"), "row_id", "reason") == [
        (4, "orphan"),
        (5, "unsound"),
    ]

    rerun_result = maintenance.upsert_ad_events(spark, data_dir, tmp_path)
    assert set(collect_sorted(rerun_result, "outcome")) == {("unchanged",)}
    assert Store(spark, tmp_path).folders("ad_events") == after.folders("ad_events")


@pytest.mark.parametrize("filter_words", [1, 1024])
def test_event_upsert_skips_full_rebalance_when_clustered_by_date(
    spark, tmp_path, monkeypatch, filter_words
):
    existing_events = [
        event(n, event_ts=december_ts(1 + n // 10_000)) for n in range(30_000)
    ]
    incoming_events = [
        existing_events[0],
        *(event(n, event_ts=december_ts(4)) for n in range(10_000, 32_000, 500)),
    ]
    feed = [as_feed_row(row_id, row) for row_id, row in enumerate(incoming_events)]
    data_dir = write_tables(
        tmp_path,
        campaigns=[campaign(1)],
        users=[user(1)],
        ad_events=existing_events,
        raw_ad_events=feed,
    )
    write_calls, original_write = [], Store._write

    def spy_write(store, name, df, rebalance):
        write_calls.append((name, rebalance))
        return original_write(store, name, df, rebalance)

    monkeypatch.setattr(Store, "_write", spy_write)
    with setting(spark, FILTER_WORDS_CONF, filter_words):
        merged = maintenance.upsert_ad_events(spark, data_dir, tmp_path / "out")
    assert assert_matches_sql(merged, load_sql("upsert_ad_events"), data_dir) == 30_004
    assert [rebalance for name, rebalance in write_calls if name == AD_EVENTS.name] == [
        False,
        False,
    ]


@pytest.mark.parametrize(
    ("size", "day", "gathered"),
    [
        (4_000_000, "id DIV 200000", True),
        (4_000_000, "id % 20", False),
        (4000, "id DIV 200", False),
        (0, "id", False),
    ],
)
def test_is_clustered_by_requires_few_large_output_files(spark, size, day, gathered):
    df = spark.range(size, numPartitions=20).selectExpr(f"{day} AS day")
    assert partitions.is_clustered_by(df, "day") is gathered


def test_append_is_idempotent_and_preserves_existing_files(spark, data_dir, tmp_path):
    before = Store(spark, tmp_path)
    copy_missing(before, data_dir, AD_EVENTS)
    assert collect_sorted(maintenance.table_append(spark, data_dir, tmp_path))[0] == (
        "ad_events",
        3,
        1,
        4,
        4,
    )

    after = Store(spark, tmp_path)
    assert set(before.folders("ad_events")) < set(after.folders("ad_events"))
    reasons = [
        reason
        for _, reason in collect_sorted(
            after.read("rejected_ad_events"), "row_id", "reason"
        )
    ]
    assert reasons == ["duplicate", "duplicate", "orphan", "unsound"]
    assert set(
        collect_sorted(
            maintenance.table_append(spark, data_dir, tmp_path), "rows_appended"
        )
    ) == {(0,)}


def test_later_invalid_row_does_not_overwrite_valid_campaign_version(
    spark, data_dir, tmp_path
):
    for outcome in ("updated", "unchanged"):
        merged = maintenance.upsert_campaigns(spark, data_dir, tmp_path)
        assert collect_sorted(merged, "budget", "outcome") == [(99.0, outcome)]
    [rejected_row] = Store(spark, tmp_path).read("rejected_campaigns").collect()
    assert rejected_row.faults == {"budget": "malformed"}
    assert json.loads(rejected_row.content)["budget"] == "lots"


def test_user_upsert_removes_interests_no_longer_listed(spark, data_dir, tmp_path):
    for _ in range(2):
        merged = maintenance.upsert_users(spark, data_dir, tmp_path)
        assert collect_sorted(merged, "user_id", "interests", "from_feed") == [
            (1, "Cars", True),
            (2, "Pets", False),
        ]
    store = Store(spark, tmp_path)
    assert collect_sorted(store.read("rejected_users"), "faults") == [
        ({"age": "missing"},)
    ]
    assert collect_sorted(store.read("rejected_user_interests"), "faults") == [
        ({"interests": "too_long"},)
    ]


def test_daily_metrics_count_redelivered_events_once(spark, tmp_path):
    existing_events = [
        event(1, event_ts=december_ts(1)),
        event(2, event_ts=december_ts(2)),
    ]
    first_feed = [as_feed_row(1, event(3, event_ts=december_ts(2)))]
    second_feed = [*first_feed, as_feed_row(2, event(4, event_ts=december_ts(1)))]

    def refresh(feed):
        data_dir = write_tables(
            tmp_path / f"feed-{len(feed)}",
            ad_events=existing_events,
            raw_ad_events=feed,
        )
        metrics = daily_metrics.refresh_daily_metrics(spark, data_dir, tmp_path / "out")
        counts = [
            row[1:]
            for row in collect_sorted(
                metrics, "event_date", "total_impressions", "added_impressions"
            )
        ]
        return counts, Store(spark, tmp_path / "out").folders(
            daily_metrics.DAILY_METRICS, [december_ts(2).date()]
        )

    counts, second_day_dirs = refresh(first_feed)
    assert counts == [(1, 0), (2, 1)]
    assert refresh(second_feed) == ([(2, 1), (2, 1)], second_day_dirs)
    assert refresh(second_feed) == ([(2, 1), (2, 1)], second_day_dirs)


def test_cascade_delete_is_idempotent(spark, data_dir, tmp_path):
    for expected_counts in ([3, 0, 1, 1], [0, 0, 0, 0]):
        remaining = maintenance.cascade_delete(spark, data_dir, tmp_path)
        assert collect_sorted(remaining) == [
            ("campaigns", "1"),
            ("user_interests", "2,Pets"),
            ("users", "2"),
        ]
        counts = Store(spark, tmp_path).read(maintenance.DELETE_COUNTS)
        assert [
            count for _, count in collect_sorted(counts, "table_name", "rows_removed")
        ] == expected_counts
    assert read_table(spark, data_dir, AD_EVENTS).count() == 3


def test_every_feed_row_is_either_normalized_or_quarantined(
    spark, awkward_dir, tmp_path
):
    normalized = normalize.normalize_ad_events(spark, awkward_dir, tmp_path).select(
        "row_id"
    )
    rejected = Store(spark, tmp_path).read("rejected_ad_events").select("row_id")
    assert_same_rows(
        normalized.union(rejected),
        read_table(spark, awkward_dir, RAW_AD_EVENTS).select("row_id"),
    )


def test_snapshot_overwrites_previous_and_drop_preserves_events(
    spark, data_dir, tmp_path
):
    copy_missing(Store(spark, tmp_path), data_dir, AD_EVENTS)
    assert reports.snapshot_latest(spark, tmp_path, tmp_path).count() == 3
    assert (
        reports.snapshot_latest(
            spark, tmp_path, tmp_path, anchor=datetime(2025, 1, 2, 12)
        ).count()
        == 2
    )
    reports.drop_snapshot(spark, tmp_path)
    assert Store(spark, tmp_path).names == ["ad_events"]
    assert read_table(spark, tmp_path, AD_EVENTS).count() == 3


def test_backfill_overwrites_only_dates_in_range(spark, data_dir, tmp_path):
    advertisers.advertiser_spending_backfill(spark, data_dir, tmp_path / "out")
    corrected_dir = write_tables(
        tmp_path / "in",
        campaigns=[campaign(1)],
        ad_events=[event(1, event_ts=december_ts(2), ad_cost=Decimal(7))],
    )
    history = advertisers.advertiser_spending_backfill(
        spark, corrected_dir, tmp_path / "out"
    )
    assert [
        spend for _, spend in collect_sorted(history, "report_date", "total_spending")
    ] == [1.0, 7.0, 3.0]


def test_wide_export_overwrites_previous_export(spark, data_dir, tmp_path):
    assert [
        exports.export_wide_events(spark, data_dir, tmp_path).count() for _ in range(2)
    ] == [3, 3]


def test_engagement_documents_are_nested_json(spark, data_dir, tmp_path):
    exports.user_engagement_documents(spark, data_dir, tmp_path)
    [export_dir] = Store(spark, tmp_path).folders(exports.ENGAGEMENT_DOCUMENTS)
    documents = [
        json.loads(line)
        for path in Path(export_dir).glob("*.json")
        for line in path.read_text().splitlines()
    ]
    assert (
        user(
            1,
            interests=["Chess"],
            totals={
                "total_impressions": 3,
                "total_clicks": 0,
                "last_seen": "2024-12-03T12:00:00.000000",
            },
            latest_clicks=[],
        )
        in documents
    )


def test_failed_report_suite_publishes_nothing_and_unpersists_snapshot(
    spark, data_dir, tmp_path, monkeypatch
):
    original_export = Store.export

    def fail_on_third_report(store, name, df):
        if len(store.names) == 2:
            raise OSError("stopped by the test")
        return original_export(store, name, df)

    monkeypatch.setattr(Store, "export", fail_on_third_report)
    with pytest.raises(OSError):
        reports.report_suite(spark, data_dir, tmp_path)
    assert Store(spark, tmp_path).names == []
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_check_stored_tables_reports_constraint_violations(spark, tmp_path):
    users = [
        user(1, user_location="é" * 30),
        user(2, user_location="é" * 31, gender="Unknown", age=None),
    ]
    assert collect_sorted(
        checks.check_stored_tables(
            spark, write_tables(tmp_path, users=users, ad_events=[event(1)])
        )
    ) == [
        ("users", "2", "age", "missing"),
        ("users", "2", "gender", "bad_gender"),
        ("users", "2", "user_location", "too_long"),
    ]
