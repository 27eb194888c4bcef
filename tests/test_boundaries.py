"""Boundary-condition tests for each job, with hand-computed expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from clickloom.analytics import behaviour, breakdowns, rates, trends
from clickloom.plans import checks, history, reports
from tests.builders import (
    DEFAULT_TIMESTAMP,
    as_feed_row,
    campaign,
    event,
    user,
    write_tables,
)
from tests.compare import collect_sorted

ONE_MICROSECOND = timedelta(microseconds=1)


def at(minutes: float) -> datetime:
    return DEFAULT_TIMESTAMP + timedelta(minutes=minutes)


def test_gap_of_exactly_thirty_minutes_continues_session(spark, tmp_path):
    events = [
        event(2, event_ts=at(0), device="TV"),
        event(1, event_ts=at(0), campaign_id=None),
        event(
            3, event_ts=at(30), campaign_id=2, was_clicked=True, ad_revenue=Decimal(5)
        ),
        event(4, event_ts=at(60) + ONE_MICROSECOND, device="TV"),
        event(5, user_id=None),
    ]
    assert collect_sorted(
        behaviour.user_sessions(spark, write_tables(tmp_path, ad_events=events))
    ) == [
        (1, 1, at(0), at(30), 3, 1, 2, "Mobile", 5.0),
        (1, 2, at(60) + ONE_MICROSECOND, at(60) + ONE_MICROSECOND, 1, 0, 1, "TV", 0.0),
    ]


def test_anomaly_must_exceed_five_deviations_from_median_of_even_sized_sample(
    spark, tmp_path
):
    daily_costs = {
        1: [10] * 7 + [12] * 5 + [16, 17],
        2: [10] * 6 + [12] * 6 + [99],
        3: [10] * 13 + [99],
    }
    events = [
        event(
            100 * campaign_id + day,
            campaign_id=campaign_id,
            event_ts=DEFAULT_TIMESTAMP + timedelta(day),
            ad_cost=Decimal(cost),
        )
        for campaign_id, costs in daily_costs.items()
        for day, cost in enumerate(costs)
    ]
    result = trends.spend_anomalies(spark, write_tables(tmp_path, ad_events=events))
    assert collect_sorted(result) == [(1, date(2024, 12, 28), 17.0, 11.0, 1.0)]


def test_exposure_order_breaks_timestamp_ties_by_event_id(spark, tmp_path):
    events = [
        event(2, was_clicked=True, ad_cost=Decimal(7)),
        event(1),
        event(3, campaign_id=2),
        event(4, user_id=None),
    ]
    result = behaviour.ad_fatigue(spark, write_tables(tmp_path, ad_events=events))
    assert collect_sorted(result) == [(1, 2, 0, 0.0, 7.0, 1), (2, 1, 1, 100.0, 0.0, 0)]


def test_adjusted_ctr_is_equal_for_campaigns_differing_only_in_device_mix(
    spark, tmp_path
):
    strata = [
        (1, "Mobile", 8, 4),
        (1, "TV", 4, 1),
        (2, "Mobile", 4, 2),
        (2, "TV", 8, 2),
    ]
    events = [
        event(
            100 * stratum + n,
            campaign_id=campaign_id,
            device=device,
            was_clicked=n < clicks,
        )
        for stratum, (campaign_id, device, impressions, clicks) in enumerate(strata)
        for n in range(impressions)
    ]
    result = rates.adjusted_campaign_ctr(
        spark, write_tables(tmp_path, ad_events=events)
    )
    assert collect_sorted(result) == [
        pytest.approx((1, 12, 500 / 12, 37.5)),
        pytest.approx((2, 12, 400 / 12, 37.5)),
    ]


def test_delay_percentiles_use_nearest_rank_without_interpolation(spark, tmp_path):
    delays = [-1, 0, 1, 1, 2, 2.5, 3, 4, 5, 6, 60]
    events = [
        event(n, was_clicked=True, click_ts=at(delay / 60))
        for n, delay in enumerate(delays)
    ]
    events += [event(20, was_clicked=True), event(21, click_ts=at(9))]
    data_dir = write_tables(tmp_path, ad_events=events, campaigns=[campaign(1)])
    result = breakdowns.click_delay_percentiles(spark, data_dir)
    assert collect_sorted(result) == [("Mobile", "300x250", 10, 2.5, 6.0, 60.0, 60.0)]


def test_grouping_ignores_case_and_accents_but_not_trailing_spaces(spark, tmp_path):
    users = [
        user(n, user_location=name)
        for n, name in enumerate(["Peru", "PERU", "Perú", "Peru "])
    ]
    devices = enumerate(["tv", "TV", "Tv", "TV "])
    events = [
        event(n, user_id=n, ad_revenue=Decimal(1), device=name, was_clicked=n == 0)
        for n, name in devices
    ]
    assert collect_sorted(
        reports.reports_ignoring_case(
            spark, write_tables(tmp_path, ad_events=events, users=users)
        )
    ) == [
        ("device_performance", "TV", 33.3333, None),
        ("regional_analysis", "PERU", 3.0, None),
        ("regional_analysis", "Peru ", 1.0, None),
    ]


def test_keys_are_compared_after_casting(spark, tmp_path):
    feed = [
        as_feed_row(1, user(7), user_id="007", interests="Pets,pets"),
        as_feed_row(2, user(7), age="old", interests="Pets"),
        as_feed_row(3, user(1), user_id=" +1", interests="Cars"),
        as_feed_row(4, user(8), age="", interests="Cars"),
    ]
    events = [
        event(n, user_id=user_id, campaign_id=None)
        for n, user_id in enumerate([1, 7, 8, 8, None])
    ]
    data_dir = write_tables(tmp_path, users=[user(1)], raw_users=feed, ad_events=events)
    assert collect_sorted(checks.check_primary_keys(spark, data_dir)) == [
        ("user_interests", "7,Pets", 2, 0),
        ("users", "1", 1, 1),
        ("users", "7", 2, 0),
    ]
    assert collect_sorted(checks.check_foreign_keys(spark, data_dir)) == [
        ("ad_events", "user_id", 8, 2)
    ]


def test_event_is_attributed_to_highest_version_as_of_event_time(spark, tmp_path):
    changes = [(20, 10), (20, 15), (0, 40), (20, 30)]
    feed = [
        as_feed_row(n, campaign(1, budget=Decimal(budget)), at(minutes))
        for n, (budget, minutes) in enumerate(changes)
    ]
    events = [
        event(n, event_ts=ts)
        for n, ts in enumerate(
            [at(10) - ONE_MICROSECOND, at(10), at(29), at(30), at(50)]
        )
    ]
    data_dir = write_tables(tmp_path, ad_events=events, raw_campaigns=feed)
    assert collect_sorted(history.spend_by_campaign_version(spark, data_dir)) == [
        (1, 0, None, None, None, 1, 0, 1.0, 0.0, 1.0, None),
        (1, 1, at(10), at(40), 20.0, 2, 0, 2.0, 0.0, 3.0, 0.15),
        (1, 2, at(40), at(30), 0.0, 0, 0, 0.0, 0.0, 3.0, None),
        (1, 3, at(30), None, 20.0, 2, 0, 2.0, 0.0, 5.0, 0.25),
    ]
