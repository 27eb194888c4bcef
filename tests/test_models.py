"""Tests for model accuracy on held-out events, data leakage and edge-case inputs."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from clickloom.models import (
    events,
    forecast,
    invalid_traffic,
    recommendations,
    segments,
)
from clickloom.plain_sql import load_sql
from clickloom.sources.store import Store
from tests.builders import DEFAULT_TIMESTAMP, campaign, event, user, write_tables
from tests.compare import connect_duckdb, collect_sorted

CUTOFF = datetime(2024, 11, 30, 23, 47, 12)


def read(data_dir, name) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def copy_with_altered_outcomes(data_dir, output_dir, since: datetime) -> str:
    """Copy the dataset, altering the outcome of every event at or after ``since``."""
    altered_events = [
        (
            row
            | {
                "was_clicked": not row["was_clicked"],
                "click_ts": None,
                "ad_cost": Decimal(9),
                "ad_revenue": Decimal(9),
            }
            if row["event_ts"] >= since
            else row
        )
        for row in read(data_dir, "ad_events")
    ]
    other_tables = {
        name: read(data_dir, name) for name in ("campaigns", "users", "user_interests")
    }
    return write_tables(output_dir, ad_events=altered_events, **other_tables)


def clicked_pairs(data_dir, operator: str) -> set[tuple[int, int]]:
    clicks_sql = f"FROM ({load_sql('identified_events')}) WHERE was_clicked AND event_ts {operator} '{CUTOFF}'"
    return set(
        connect_duckdb(data_dir)
        .sql(f"SELECT user_id, campaign_id {clicks_sql}")
        .fetchall()
    )


def candidate_campaigns(data_dir, clicks) -> set[int]:
    campaigns = read(data_dir, "campaigns")
    active_ids = {
        row["campaign_id"]
        for row in campaigns
        if row["campaign_end_date"] >= date(2024, 12, 1)
    }
    return active_ids & {campaign_id for _, campaign_id in clicks}


def test_click_model_auc_and_calibration_on_holdout(spark, large_dir, tmp_path):
    scores = events.click_prediction(spark, large_dir, tmp_path).toArrow().to_pandas()
    positives = scores.was_clicked.sum()
    negatives = (~scores.was_clicked).sum()
    auc = (
        (
            scores.click_probability.rank()[scores.was_clicked].sum()
            - positives * (positives + 1) / 2
        )
        / positives
        / negatives
    )

    assert auc >= 0.6
    assert scores.click_probability.mean() == pytest.approx(
        scores.was_clicked.mean(), rel=0.2
    )
    assert Store(spark, tmp_path).read(
        "click_model_quality"
    ).first().area_under_roc == pytest.approx(auc, abs=1e-3)


def test_cost_model_beats_fixed_bid_ratio_baseline(spark, sample_dir, tmp_path):
    predictions = (
        events.ad_cost_prediction(spark, sample_dir, tmp_path).toArrow().to_pandas()
    )
    bid_ratio_sql = f"SELECT sum(ad_cost) / sum(bid_amount) FROM ad_events WHERE event_ts < '{CUTOFF}'"
    baseline_sql = f"SELECT avg(abs(bid_amount * ({bid_ratio_sql}) - ad_cost)) FROM ad_events WHERE event_ts >= '{CUTOFF}'"
    [(baseline_mae,)] = connect_duckdb(sample_dir).sql(baseline_sql).fetchall()
    mae = (predictions.predicted_cost - predictions.ad_cost).abs().mean()

    assert mae <= 0.75 * baseline_mae
    assert collect_sorted(Store(spark, tmp_path).read("cost_model_quality")) == [
        pytest.approx((len(predictions), mae, baseline_mae))
    ]


@pytest.mark.parametrize(
    "job, column",
    [
        (events.click_prediction, "click_probability"),
        (events.ad_cost_prediction, "predicted_cost"),
    ],
)
def test_scores_every_holdout_event_without_label_leakage(
    spark, awkward_dir, tmp_path, job, column
):
    scores = dict(collect_sorted(job(spark, awkward_dir), "event_id", column))
    assert set(scores) == {
        row["event_id"]
        for row in read(awkward_dir, "ad_events")
        if row["event_ts"] >= CUTOFF
    }
    assert all(map(math.isfinite, scores.values()))
    altered_dir = copy_with_altered_outcomes(awkward_dir, tmp_path, CUTOFF)
    assert dict(
        collect_sorted(job(spark, altered_dir), "event_id", column)
    ) == pytest.approx(scores, abs=1e-6)


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_segments_reduce_variance_and_report_exact_centroid_distances(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    interests = (
        connect_duckdb(data_dir)
        .sql(load_sql("matchable_interests"))
        .df()
        .assign(held=1.0)
    )
    features = (
        interests.pivot(index="user_id", columns="interest", values="held")
        .fillna(0)
        .sort_index()
    )
    result = (
        segments.user_segments(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("user_id")
        .sort_index()
    )

    assert list(result.index) == list(features.index)
    assert set(result.segment_id) == set(range(6))
    assert np.array_equal(result.interest_count, features.sum(axis=1))
    centroids = features.groupby(result.segment_id).transform("mean")
    assert np.allclose(
        result.squared_distance, ((features - centroids) ** 2).sum(axis=1)
    )
    assert (
        result.squared_distance.sum()
        <= 0.85 * ((features - features.mean()) ** 2).to_numpy().sum()
    )
    assert result.segment_id.groupby(features.apply(tuple, axis=1)).nunique().max() == 1


def test_recommendations_match_brute_force_scoring(spark, awkward_dir):
    clicks = clicked_pairs(awkward_dir, "<")
    target_interests = {
        row["campaign_id"]: row["target_interest"].strip().lower()
        for row in read(awkward_dir, "campaigns")
    }
    click_counts = Counter(user_id for user_id, _ in clicks)
    weights = defaultdict(lambda: Counter({None: 0.5}))
    for user_id, campaign_id in clicks:
        weights[user_id].update(filter(None, [target_interests.get(campaign_id)]))

    def compute_affinity(interest, campaign_id):
        peers = [user_id for user_id in weights if interest in weights[user_id]]
        return sum((peer, campaign_id) in clicks for peer in peers) / len(peers)

    expected = []
    for user_id, interests in sorted(weights.items()):
        scores = {
            campaign_id: max(
                count / click_counts[user_id] * compute_affinity(interest, campaign_id)
                for interest, count in interests.items()
            )
            for campaign_id in candidate_campaigns(awkward_dir, clicks)
            if (user_id, campaign_id) not in clicks
        }
        top_campaigns = sorted(
            scores, key=lambda campaign_id: (-scores[campaign_id], campaign_id)
        )[:5]
        expected += [
            (user_id, rank, campaign_id, scores[campaign_id])
            for rank, campaign_id in enumerate(top_campaigns, 1)
        ]
    assert (
        collect_sorted(recommendations.campaign_recommendations(spark, awkward_dir))
        == expected
    )


def test_recommendation_hit_rate_beats_random_baseline(spark, large_dir, tmp_path):
    result = collect_sorted(
        recommendations.campaign_recommendations(spark, large_dir, tmp_path),
        "user_id",
        "campaign_id",
    )
    train_clicks = clicked_pairs(large_dir, "<")
    holdout_clicks = clicked_pairs(large_dir, ">=")
    candidates = candidate_campaigns(large_dir, train_clicks)
    excluded_counts = Counter(
        user_id for user_id, campaign_id in train_clicks if campaign_id in candidates
    )
    train_users = {user_id for user_id, _ in train_clicks}
    baseline_hits = sum(
        5 / (len(candidates) - excluded_counts[user_id])
        for user_id, campaign_id in holdout_clicks - train_clicks
        if user_id in train_users and campaign_id in candidates
    )
    hits = len(holdout_clicks.intersection(result))

    assert hits >= 5 * baseline_hits
    assert collect_sorted(
        Store(spark, tmp_path).read(recommendations.RECOMMENDATION_QUALITY_TABLE)
    ) == [(5 * len(train_users), hits)]


def test_forecast_beats_weekly_seasonal_naive_baseline(spark, large_dir, tmp_path):
    query = """SELECT (advertiser_name, event_ts::DATE), sum(ad_cost)::DOUBLE
               FROM ad_events JOIN campaigns USING (campaign_id) GROUP BY ALL"""
    daily_spend = dict(connect_duckdb(large_dir).sql(query).fetchall())
    result = collect_sorted(forecast.spend_forecast(spark, large_dir, tmp_path))

    train_advertisers = sorted(
        {name for name, day in daily_spend if day <= date(2024, 12, 23)}
    )
    assert [row[:2] for row in result] == [
        (name, date(2024, 12, day))
        for name in train_advertisers
        for day in range(24, 31)
    ]
    assert [row[3] for row in result] == [daily_spend.get(row[:2], 0) for row in result]
    error = sum(abs(predicted - actual) for _, _, predicted, actual in result)
    baseline_error = sum(
        abs(daily_spend.get((name, day - timedelta(7)), 0) - actual)
        for name, day, _, actual in result
    )
    assert error < baseline_error
    assert collect_sorted(
        Store(spark, tmp_path).read(forecast.FORECAST_QUALITY_TABLE)
    ) == [pytest.approx((error, baseline_error))]


def test_forecast_has_no_leakage_from_holdout_week(spark, awkward_dir, tmp_path):
    def run_forecast(data_dir):
        return {
            row[:2]: row[2]
            for row in collect_sorted(forecast.spend_forecast(spark, data_dir))
        }

    original = run_forecast(awkward_dir)
    assert all(0 <= value < math.inf for value in original.values())
    assert run_forecast(
        copy_with_altered_outcomes(awkward_dir, tmp_path, datetime(2024, 12, 24))
    ) == pytest.approx(original)


def test_synthetic_bots_get_highest_anomaly_scores(spark, tmp_path):
    rng = Random(0)

    def make_impression(user_id, event_ts, clicked, delay_seconds=20):
        click_ts = event_ts + timedelta(seconds=delay_seconds) if clicked else None
        return event(
            rng.getrandbits(64),
            user_id=user_id,
            event_ts=event_ts,
            was_clicked=clicked,
            click_ts=click_ts,
        )

    impressions = [
        make_impression(
            user_id,
            DEFAULT_TIMESTAMP + timedelta(rng.randrange(30), hours=rng.uniform(-7, 11)),
            rng.random() < 0.1,
        )
        for user_id in [None, *range(10, 300)]
        for _ in range(rng.randrange(5, 40))
    ]
    impressions += [
        make_impression(
            1, DEFAULT_TIMESTAMP + timedelta(seconds=n), True, delay_seconds=0
        )
        for n in range(20)
    ]
    impressions += [
        make_impression(999, DEFAULT_TIMESTAMP + timedelta(days=n, hours=-9), False)
        for n in range(200)
    ]
    data_dir = write_tables(
        tmp_path, ad_events=impressions, users=[user(user_id) for user_id in range(300)]
    )

    scores = {
        row.user_id: row
        for row in invalid_traffic.invalid_traffic_scores(spark, data_dir).collect()
    }
    assert set(scores) == {999, *range(300)}
    assert set(
        sorted(scores, key=lambda user_id: scores[user_id].anomaly_score)[-2:]
    ) == {1, 999}
    assert (scores[0].anomaly_score, scores[0].main_signal) == (0.0, None)


def test_october_spend_affects_forecast(spark, tmp_path):
    def forecast_total_spend(cost):
        ad_events = [
            event(1, event_ts=datetime(2024, 10, 6), ad_cost=Decimal(cost)),
            event(2),
        ]
        data_dir = write_tables(
            tmp_path / str(cost), ad_events=ad_events, campaigns=[campaign(1)]
        )
        return sum(
            row.forecast_spending
            for row in forecast.spend_forecast(spark, data_dir).collect()
        )

    assert forecast_total_spend(100) > 2 * forecast_total_spend(1)


def test_each_interest_has_unique_feature_index(spark):
    interests = spark.range(5000).selectExpr(
        "id % 1000 AS user_id", "concat('interest ', id) AS interest"
    )
    vectors = [
        row.features for row in segments.build_interest_vectors(interests).collect()
    ]
    assert sorted(index for vector in vectors for index in vector.indices) == list(
        range(5000)
    )
