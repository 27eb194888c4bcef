"""Streaming results must not depend on batch boundaries, crashes or, where allowed, arrival order."""

from datetime import timedelta
from decimal import Decimal
from functools import partial
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from clickloom.functions.measures import cast_decimals_to_double
from clickloom.functions.times import DEFAULT_ANCHOR
from clickloom.operators.reports import trailing_months
from clickloom.plain_sql import load_sql
from clickloom.schema import AD_EVENTS, CAMPAIGNS, RAW_AD_EVENTS, RAW_CAMPAIGNS, USERS
from clickloom.session import setting
from clickloom.sources.compaction import MAX_FOLDERS_CONF
from clickloom.sources.store import Store
from clickloom.sources.tables import read_table, read_tables
from clickloom.streaming import alerts, ingest, metrics, users
from clickloom.streaming.replay import read_stream
from tests.builders import DEFAULT_TIMESTAMP, campaign, event, write_file, write_tables
from tests.compare import assert_matches_sql, collect_sorted


class StreamingJobHarness:
    """Writes micro-batches to a source directory and restarts the streaming job for each one."""

    def __init__(self, spark, folder, table, job):
        self._spark = spark
        self._folder = folder
        self._table = table
        self._job = job
        self._batches = 0

    def feed(self, rows: list[dict], crash_first: bool = False) -> Store:
        """Process a batch. With ``crash_first``, fail between the store and checkpoint commits, then restart."""
        self._batches += 1
        write_file(
            self._folder / "inbox" / f"{self._batches}.parquet", self._table, rows
        )
        if crash_first:
            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                StreamingQueryException, match="by the test"
            ):
                patch.setattr(
                    Store, "_publish", make_crashing_publisher(Store._publish)
                )
                self._run()
        self._run()
        return Store(self._spark, self._folder / "out")

    def _run(self):
        stream = read_stream(self._spark, self._folder / "inbox", self._table)
        self._job(stream, str(self._folder / "out")).trigger(
            availableNow=True
        ).start().awaitTermination()


def make_crashing_publisher(publish, calls: int = 1):
    published_stores = []

    def publish_and_crash(store):
        publish(store)
        published_stores.append(store)
        if len(published_stores) == calls:
            raise OSError("stopped by the test")

    return publish_and_crash


@pytest.fixture
def check(spark, awkward_dir, tmp_path):
    """Return a helper that runs a job in two batches, crashing in the first, and checks it against reference SQL."""

    def run_and_verify(table, job, result_name, sql_name, sort_columns=None) -> Store:
        rows = pq.read_table(f"{awkward_dir}/{table.name}.parquet").to_pylist()
        Random(0).shuffle(rows)
        if sort_columns:
            rows.sort(key=lambda row: [row[name] for name in sort_columns])
        harness = StreamingJobHarness(spark, tmp_path, table, job)
        split_index = len(rows) * 3 // 5
        harness.feed(rows[:split_index], crash_first=True)
        store = harness.feed(rows[split_index:])
        partition_columns = ["end_date", "month_start"] + ["event_date"] * (
            result_name != metrics.REGIONAL_REVENUE
        )
        assert assert_matches_sql(
            cast_decimals_to_double(store.read(result_name).drop(*partition_columns)),
            load_sql(sql_name),
            awkward_dir,
        )
        return store

    return run_and_verify


def test_event_loader_stores_or_quarantines_each_row_exactly_once(
    spark, awkward_dir, check
):
    known_users, campaigns, feed = read_tables(
        spark, awkward_dir, USERS, CAMPAIGNS, RAW_AD_EVENTS
    )
    job = partial(ingest.event_loader, users=known_users, campaigns=campaigns)
    store = check(RAW_AD_EVENTS, job, "ad_events", "stream_load_ad_events", ["row_id"])
    rejected_df = store.read("rejected_ad_events")
    assert sorted(
        collect_sorted(store.read("ad_events"), "row_id")
        + collect_sorted(rejected_df, "row_id")
    ) == collect_sorted(feed, "row_id")
    assert set(collect_sorted(rejected_df, "reason")) == {
        ("unsound",),
        ("orphan",),
        ("duplicate",),
    }


def test_campaign_upserts_are_order_independent(spark, awkward_dir, check):
    job = partial(
        ingest.campaign_upserter, campaigns=read_table(spark, awkward_dir, CAMPAIGNS)
    )
    rejected_rows = collect_sorted(
        check(RAW_CAMPAIGNS, job, "campaigns", "stream_upsert_campaigns").read(
            "rejected_campaigns"
        )
    )
    assert 0 < len(rejected_rows) == len({row[0] for row in rejected_rows})


def test_hourly_totals_are_order_independent(check):
    store = check(
        RAW_AD_EVENTS,
        metrics.hourly_totals,
        metrics.HOURLY_METRICS,
        "stream_hourly_campaign_metrics",
    )
    delays = [
        row.received_at - row.event_ts
        for row in store.read(metrics.UNTIMELY_EVENTS).collect()
    ]
    assert delays and not any(
        timedelta(0) <= delay <= timedelta(hours=24) for delay in delays
    )


def test_device_ctr_is_order_independent(check):
    check(
        AD_EVENTS, metrics.sliding_device_rates, metrics.DEVICE_CTR, "stream_device_ctr"
    )


def test_regional_revenue_is_order_independent(spark, awkward_dir, check):
    def build_revenue_writer(events, destination):
        recent_events = trailing_months(events, DEFAULT_ANCHOR)
        return metrics.daily_revenue(
            recent_events, destination, read_table(spark, awkward_dir, USERS)
        )

    check(
        AD_EVENTS,
        build_revenue_writer,
        metrics.REGIONAL_REVENUE,
        "stream_regional_revenue",
    )


def test_engagement_records_are_order_independent(check):
    check(
        AD_EVENTS, users.engagement_records, users.ENGAGEMENT, "stream_user_engagement"
    )


def test_sessions_are_order_independent(check):
    check(AD_EVENTS, users.live_sessions, users.SESSIONS, "stream_user_sessions")


def test_late_clicks_with_equal_timestamps_across_batches(check):
    check(
        RAW_AD_EVENTS,
        alerts.click_corrections,
        alerts.CLICK_CORRECTIONS,
        "stream_late_clicks",
        ["received_at"],
    )


def test_late_event_merges_sessions_ending_on_different_days(spark, tmp_path):
    midnight = DEFAULT_TIMESTAMP + timedelta(hours=12)
    gap = timedelta(minutes=30)
    harness = StreamingJobHarness(spark, tmp_path, AD_EVENTS, users.live_sessions)
    store = harness.feed(
        [event(1, event_ts=midnight - gap), event(2, event_ts=midnight + gap)]
    )
    assert store.read(users.SESSIONS).count() == 2
    sessions = harness.feed([event(3, event_ts=midnight)]).read(users.SESSIONS)
    assert collect_sorted(sessions.drop("end_date")) == [
        (1, midnight - gap, midnight + gap, 3, 0)
    ]


def test_budget_alert_is_emitted_once_in_triggering_batch(spark, tmp_path):
    campaigns = read_table(
        spark, write_tables(tmp_path / "data", campaigns=[campaign(1)]), CAMPAIGNS
    )
    harness = StreamingJobHarness(
        spark, tmp_path, AD_EVENTS, partial(alerts.budget_watch, campaigns=campaigns)
    )

    def feed_and_get_alerts(costs: dict[int, int], crash_first: bool = False):
        store = harness.feed(
            [
                event(event_number, ad_cost=Decimal(cost))
                for event_number, cost in costs.items()
            ],
            crash_first,
        )
        return collect_sorted(
            store.read(alerts.BUDGET_ALERTS), "event_id", "spending_at_alert"
        )

    assert feed_and_get_alerts({1: 8}, crash_first=True) == []
    assert feed_and_get_alerts({2: 1, 3: -5}, crash_first=True) == [
        (event(2)["event_id"], 9)
    ]
    assert feed_and_get_alerts({4: 20}) == [(event(2)["event_id"], 9)]


def test_replay_resumes_after_failure_and_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            Store, "_publish", make_crashing_publisher(Store._publish, calls=3)
        )
        metrics.stream_regional_revenue(spark, awkward_dir, tmp_path)
    for _ in range(2):
        result = metrics.stream_regional_revenue(spark, awkward_dir, tmp_path)
        assert_matches_sql(result, load_sql("stream_regional_revenue"), awkward_dir)


def test_two_jobs_share_a_destination(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", ad_events=[event(1)])
    for job in (users.stream_user_engagement, users.stream_user_sessions):
        assert job(spark, data_dir, tmp_path / "out", batches=1).count() == 1


def test_replay_raises_when_batch_files_are_missing(
    spark, awkward_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="by the test"):
        patch.setattr(Store, "_publish", make_crashing_publisher(Store._publish))
        metrics.stream_device_ctr(spark, awkward_dir, tmp_path)
    next(tmp_path.rglob("*.parquet")).unlink()
    with pytest.raises(FileNotFoundError, match="batches are missing"):
        metrics.stream_device_ctr(spark, awkward_dir, tmp_path)


def test_batch_writes_only_changed_rows_and_compacts_small_folders(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, AD_EVENTS, users.engagement_records)
    with setting(spark, MAX_FOLDERS_CONF, 2), setting(
        spark, "spark.sql.shuffle.partitions", 2
    ):
        [base_folder] = harness.feed(
            [event(n, user_id=n) for n in range(5000)]
        ).folders(users.ENGAGEMENT)
        for event_number in (5001, 5002):
            store = harness.feed([event(event_number)])
            first_folder, latest_folder = store.folders(users.ENGAGEMENT)
            assert (
                first_folder == base_folder
                and spark.read.parquet(latest_folder).count() == 1
            )
    assert collect_sorted(
        store.read(users.ENGAGEMENT).groupBy("total_impressions").count()
    ) == [(1, 4999), (3, 1)]
