"""Forecast advertisers' daily spending."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.measures import (
    cast_decimals_to_double,
    coalesce_zero,
    sum_columns,
)
from clickloom.functions.times import DEFAULT_ANCHOR, event_date
from clickloom.operators.reports import totals_by_campaign
from clickloom.schema import AD_EVENTS, CAMPAIGNS
from clickloom.sources.scratch import materialize, temporary_tables
from clickloom.sources.store import Store
from clickloom.sources.tables import read_tables

FORECAST_TABLE = "spend_forecast"
FORECAST_QUALITY_TABLE = "forecast_quality"
_DAYS_PER_WEEK = 7
# Exponential decay over the full history, with a half-life of two weeks.
_DAILY_DECAY = 0.5 ** (1 / 14)
# Weight of the prior (the median campaign level), in days of a campaign's own history.
_PRIOR_DAYS = 0.5


def spend_forecast(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    last_day: date = DEFAULT_ANCHOR.date() - timedelta(days=_DAYS_PER_WEEK),
) -> DataFrame:
    """Publish each advertiser's forecast and actual daily spend for the week after ``last_day``.

    Also publishes ``forecast_quality``: the total absolute error of the model and of a seasonal naive
    baseline that repeats the previous week.
    """
    events, campaigns = read_tables(spark, data_dir, AD_EVENTS, CAMPAIGNS)
    store = Store(spark, destination)
    join_keys = ["advertiser_name", "forecast_date"]
    with temporary_tables(spark), store.transaction():
        daily_spend = totals_by_campaign(events, event_date()).join(
            campaigns, "campaign_id"
        )
        daily_spend = materialize(
            daily_spend.select(
                "advertiser_name", "campaign_id", "event_date", "total_spending"
            )
        )
        advertiser_spend = daily_spend.groupBy("advertiser_name", "event_date").agg(
            *sum_columns("total_spending")
        )

        def with_lagged_spend(
            df: DataFrame, output_col: str, lag_days: int
        ) -> DataFrame:
            lagged = advertiser_spend.withColumn(
                "forecast_date", F.date_add("event_date", lag_days)
            )
            return df.join(lagged, join_keys, "left").select(
                *df.columns, coalesce_zero("total_spending").alias(output_col)
            )

        forecast = forecast_next_week(
            daily_spend.where(F.col("event_date") <= last_day), campaigns, last_day
        )
        published = store.replace(
            FORECAST_TABLE, with_lagged_spend(forecast, "actual_spending", 0)
        )
        errors = with_lagged_spend(published, "baseline", _DAYS_PER_WEEK).agg(
            F.sum(F.abs(F.col("forecast_spending") - F.col("actual_spending"))).alias(
                "model_error"
            ),
            F.sum(F.abs(F.col("baseline") - F.col("actual_spending"))).alias(
                "baseline_error"
            ),
        )
        store.replace(FORECAST_QUALITY_TABLE, cast_decimals_to_double(errors))
    return cast_decimals_to_double(published)


def forecast_next_week(
    daily_spend: DataFrame, campaigns: DataFrame, last_day: date
) -> DataFrame:
    """Forecast daily advertiser spend as the sum of active campaigns' levels times a global weekday factor.

    A campaign's level is its spend divided by the sum of the weekday factors of its active days, both
    exponentially decayed. Campaigns with little history are shrunk toward the median level. Advertisers
    missing from ``daily_spend`` get no forecast.
    """
    daily_spend = cast_decimals_to_double(daily_spend)
    first_day = daily_spend.agg(F.min("event_date")).first()[0] or last_day
    factors = _compute_weekday_factors(daily_spend)
    factors_by_age = [
        factors[(last_day.weekday() - age) % _DAYS_PER_WEEK]
        for age in range(2 * _DAYS_PER_WEEK)
    ]
    weekly_sums = [
        sum(factors_by_age[age + n] * _DAILY_DECAY**n for n in range(_DAYS_PER_WEEK))
        for age in range(_DAYS_PER_WEEK)
    ]

    def age_in_days(day: Column) -> Column:
        return F.datediff(
            F.lit(last_day),
            F.least(F.greatest(day, F.lit(first_day) - 1), F.lit(last_day)),
        )

    def sum_factors_through(day: Column) -> Column:
        """Sum the decayed weekday factors up to and including ``day``, as a geometric series over weeks."""
        return (
            F.pow(_DAILY_DECAY, age_in_days(day))
            * F.get(F.lit(weekly_sums), age_in_days(day) % _DAYS_PER_WEEK)
            / (1 - _DAILY_DECAY**_DAYS_PER_WEEK)
        )

    date_cols = ("campaign_start_date", "campaign_end_date")
    start = F.least(*date_cols)
    end = F.greatest(*date_cols)
    weighted_spend = F.sum(
        F.col("total_spending") * F.pow(_DAILY_DECAY, age_in_days(F.col("event_date")))
    ).alias("weighted")
    campaign_spend = campaigns.join(
        daily_spend.groupBy("campaign_id").agg(weighted_spend), "campaign_id", "left"
    )
    spend = F.greatest("weighted", F.lit(0.0))
    exposure = sum_factors_through(end) - sum_factors_through(start - 1)
    median_level = campaign_spend.agg(
        coalesce_zero(F.percentile_approx(F.try_divide(spend, exposure), 0.5))
    ).first()[0]
    level = (spend + median_level * _PRIOR_DAYS) / (exposure + _PRIOR_DAYS)

    day = F.col("forecast_date")
    expected_spend = F.when(
        day.between(start, end), level * F.get(F.lit(factors), F.weekday(day))
    ).otherwise(0.0)
    return (
        campaign_spend.withColumn(
            "forecast_date",
            F.explode(
                F.sequence(F.lit(last_day) + 1, F.lit(last_day) + _DAYS_PER_WEEK)
            ),
        )
        .groupBy("advertiser_name", "forecast_date")
        .agg(F.sum(expected_spend).alias("forecast_spending"))
        .join(daily_spend.select("advertiser_name").distinct(), "advertiser_name")
    )


def _compute_weekday_factors(daily_spend: DataFrame) -> list[float]:
    """Return each weekday's mean spend relative to the mean across weekdays, Monday first (1 if no data)."""
    daily_totals = (
        daily_spend.groupBy("event_date")
        .agg(*sum_columns("total_spending"))
        .where(F.col("total_spending") > 0)
    )
    means = dict(
        daily_totals.groupBy(F.weekday("event_date"))
        .agg(F.avg("total_spending"))
        .collect()
    )
    return [
        means[day] * len(means) / sum(means.values()) if day in means else 1.0
        for day in range(_DAYS_PER_WEEK)
    ]
