"""Tests for the analytics that avoid pairwise joins, using adversarial inputs that target their optimizations."""

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from pyspark.sql import functions as F

from clickloom.analytics import advertisers, audiences, behaviour, fraud
from clickloom.functions.times import timestamp_ntz_literal
from clickloom.plain_sql import load_sql
from tests.builders import DEFAULT_TIMESTAMP, campaign, event, write_tables
from tests.compare import assert_matches_sql, collect_sorted

ONE_MICROSECOND = timedelta(microseconds=1)


def make_numbered_events(rows) -> list[dict]:
    return [event(index, **columns) for index, columns in enumerate(rows)]


def test_backfill_lookback_is_correct_at_month_ends(spark, tmp_path):
    rng = Random(0)
    days = [
        datetime(year, 1, 20, 23, 47, 12) + timedelta(days=day)
        for year in (2023, 2024)
        for day in range(110)
    ]
    events = make_numbered_events(
        {
            "event_ts": day + offset * ONE_MICROSECOND,
            "campaign_id": rng.randrange(7),
            "ad_cost": Decimal(rng.randrange(99)),
        }
        for day in days
        for offset in (-1, 0, 1)
    )
    campaigns = [
        campaign(campaign_id, advertiser_name=f"Firm {campaign_id}")
        for campaign_id in range(7)
    ]
    data_dir = write_tables(tmp_path, ad_events=events, campaigns=campaigns)
    result = advertisers.advertiser_spending_backfill(spark, data_dir)
    assert (
        assert_matches_sql(result, load_sql("advertiser_spending_backfill"), data_dir)
        > 1000
    )


def test_finds_all_similar_pairs_near_threshold(spark, tmp_path):
    rng = Random(0)
    members = [rng.sample(range(60), rng.randrange(8, 45)) for _ in range(120)]
    members += [range(100, 100 + size) for size in (9, 10, 16, 20, 32, 33, 64, 128)]
    events = make_numbered_events(
        {"campaign_id": campaign_id, "user_id": user_id}
        for campaign_id, audience in enumerate(members)
        for user_id in audience
    )
    data_dir = write_tables(tmp_path, ad_events=events)
    result = audiences.similar_campaign_audiences(spark, data_dir)
    assert (
        assert_matches_sql(result, load_sql("similar_campaign_audiences"), data_dir)
        > 100
    )


def test_prunes_candidate_pairs_with_only_random_overlap(spark, monkeypatch):
    rng = Random(0)
    members = [rng.sample(range(6000), 200) for _ in range(150)]
    members.append(members[0][:150])
    memberships = [
        (campaign_id, user_id)
        for campaign_id, audience in enumerate(members)
        for user_id in audience
    ]
    candidate_dfs = []
    original_candidate_pairs = audiences._candidate_pairs

    def spy_candidate_pairs(*args):
        candidate_dfs.append(original_candidate_pairs(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(audiences, "_candidate_pairs", spy_candidate_pairs)
    result = audiences.find_similar_audiences(
        spark.createDataFrame(memberships, "campaign_id long, user_id long")
    )
    assert collect_sorted(result) == [(0, 150, 150, 0.75)]
    assert [candidates.count() for candidates in candidate_dfs] == [1]


def test_finds_all_similar_pairs_with_high_and_low_activity_users(spark, tmp_path):
    rng = Random(1)
    members = [
        rng.sample(range(16), rng.randrange(17))
        + rng.sample(range(pool_start, pool_start + 16), rng.randrange(17))
        for pool_start in range(100, 1100, 100)
        for _ in range(25)
    ]
    events = make_numbered_events(
        {"campaign_id": campaign_id, "user_id": user_id}
        for campaign_id, audience in enumerate(members)
        for user_id in audience
    )
    data_dir = write_tables(tmp_path, ad_events=events)
    result = audiences.similar_campaign_audiences(spark, data_dir)
    assert (
        assert_matches_sql(result, load_sql("similar_campaign_audiences"), data_dir)
        > 100
    )


def test_finds_all_click_ring_links_with_frequent_random_cooccurrence(spark, tmp_path):
    rng = Random(0)
    events = make_numbered_events(
        {
            "user_id": rng.randrange(400),
            "campaign_id": int(rng.paretovariate(0.7)),
            "event_ts": DEFAULT_TIMESTAMP + timedelta(seconds=rng.randrange(900)),
            "was_clicked": True,
        }
        for _ in range(3000)
    )
    data_dir = write_tables(tmp_path, ad_events=events)
    assert (
        assert_matches_sql(
            fraud.click_rings(spark, data_dir), load_sql("click_rings"), data_dir
        )
        > 50
    )


def test_detects_large_click_ring_without_enumerating_pairs(spark):
    n_bots = 100_000
    clicks = spark.range(n_bots).select(
        F.col("id").alias("user_id"),
        F.explode(F.lit([1, 2, 3])).alias("campaign_id"),
        timestamp_ntz_literal(DEFAULT_TIMESTAMP).alias("event_ts"),
        F.lit(True).alias("was_clicked"),
    )
    summary_df = (
        fraud.detect_click_rings(clicks)
        .groupBy("ring_id", "ring_size", "linked_users")
        .count()
    )
    assert collect_sorted(summary_df) == [(0, n_bots, n_bots - 1, n_bots)]


def test_handles_bot_clicks_in_single_window_without_enumerating_pairs(spark):
    n_clicks = 200_000
    clicks = spark.range(n_clicks).select(
        F.col("id").cast("string").alias("event_id"),
        *(F.lit(1).alias(name) for name in ("user_id", "campaign_id")),
        (
            timestamp_ntz_literal(DEFAULT_TIMESTAMP)
            + F.col("id") * F.lit(ONE_MICROSECOND)
        ).alias("event_ts"),
        F.when(F.col("id") == 0, "Desktop").otherwise("Mobile").alias("device"),
        F.lit(True).alias("was_clicked"),
        *(
            F.lit(1).cast("decimal(18,4)").alias(name)
            for name in ("ad_cost", "ad_revenue")
        ),
    )
    bursts = fraud.detect_click_bursts(clicks, timedelta(minutes=10), 5)
    assert collect_sorted(bursts, "peak_clicks", "flagged_clicks") == [
        (n_clicks, n_clicks - 4)
    ]

    desktop, mobile = collect_sorted(
        behaviour.attribute_revenue_by_device(clicks, timedelta(days=7)).drop(
            "campaign_id"
        )
    )
    assert (desktop[:3], mobile[:3]) == (
        ("Desktop", 1, n_clicks),
        ("Mobile", n_clicks - 1, 0),
    )
    assert round(float(desktop[3]), 6) == round(
        sum(1 / touches for touches in range(1, n_clicks + 1)), 6
    )
    assert round(desktop[3] + mobile[3], 4) == n_clicks


def test_expands_audience_from_given_seed_campaign(spark, tmp_path):
    edges = [(1, 1), (2, 1), (3, 1), (4, 2), (4, 3), (5, 3)]
    events = make_numbered_events(
        {"user_id": user_id, "campaign_id": campaign_id, "was_clicked": True}
        for user_id, campaign_id in edges
    )
    scores = audiences.audience_expansion(
        spark, write_tables(tmp_path, ad_events=events), campaign_id=2, iterations=1
    )
    assert collect_sorted(
        scores.withColumn("score", F.round("score", 6)).where("score > 0")
    ) == [
        (4, True, 0.7875),
        (5, False, 0.2125),
    ]


def test_bots_in_every_campaign_do_not_cause_pair_explosion(spark):
    bot_ids = F.sequence(F.lit(-6), F.lit(-1))
    regular_user_ids = F.sequence(F.col("owner") * 4, F.col("owner") * 4 + 3)
    campaigns = spark.range(30_000).select(
        F.col("id").alias("campaign_id"), F.greatest("id", F.lit(1)).alias("owner")
    )
    events = campaigns.select(
        "campaign_id", F.explode(F.concat(bot_ids, regular_user_ids)).alias("user_id")
    )
    assert collect_sorted(audiences.find_similar_audiences(events)) == [(0, 1, 10, 1.0)]


def test_detects_click_ring_with_distinct_click_patterns_without_enumerating_pairs(
    spark,
):
    n_bots, bot_id = 30_000, F.col("id")
    campaigns = F.array(F.lit(-1), F.lit(-2), F.lit(-3), bot_id, (bot_id + 1) % n_bots)
    clicks = spark.range(n_bots).select(
        bot_id.alias("user_id"),
        F.explode(campaigns).alias("campaign_id"),
        timestamp_ntz_literal(DEFAULT_TIMESTAMP).alias("event_ts"),
        F.lit(True).alias("was_clicked"),
    )
    summary_df = (
        fraud.detect_click_rings(clicks)
        .groupBy("ring_id", "ring_size", "linked_users")
        .count()
    )
    assert collect_sorted(summary_df) == [(0, n_bots, n_bots - 1, n_bots)]
