"""Score users for anomalous impression and click activity."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickloom.functions import measures
from clickloom.functions.measures import coalesce_zero, safe_divide, sum_columns
from clickloom.functions.times import floor_minutes
from clickloom.schema import AD_EVENTS, USERS
from clickloom.sources.scratch import materialize, temporary_tables
from clickloom.sources.store import Store
from clickloom.sources.tables import read_tables

TRAFFIC_SCORES_TABLE = "invalid_traffic_scores"
NORMAL_TRAFFIC_TABLE = "normal_traffic"
_NIGHT_END_HOUR = 6
_BURST_MINUTES = 10
_MIN_REACTION_TIME = timedelta(seconds=1)
_LEVELS_PER_DOUBLING = 4
_USER_COLUMNS = ["user_id", "total_impressions", "total_clicks"]


def invalid_traffic_scores(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Estimate the baseline traffic distribution and score every user for fraud review.

    Each user is measured on several signals, where higher values are more suspicious. ``normal_traffic``
    holds the fraction of users at or above each level of each signal (empirical tail probabilities,
    Li et al., 2022). A user's ``anomaly_score`` is the sum of ``-log2`` of those probabilities: a level
    reached by one user in 1,024 adds 10. ``main_signal`` is the largest contributor.
    """
    store = Store(spark, destination)
    with temporary_tables(spark), store.transaction():
        levels = compute_signal_levels(*read_tables(spark, data_dir, AD_EVENTS, USERS))
        tail_probabilities = store.replace(
            NORMAL_TRAFFIC_TABLE, compute_tail_probabilities(levels)
        )
        return store.replace(
            TRAFFIC_SCORES_TABLE, compute_anomaly_scores(levels, tail_probabilities)
        )


def compute_signal_levels(events: DataFrame, users: DataFrame) -> DataFrame:
    """Return a log-scale ``level`` per user and signal, for registered users and those only seen in events."""
    is_fast_click = F.col("was_clicked") & F.coalesce(
        F.col("click_ts") < F.col("event_ts") + _MIN_REACTION_TIME, F.lit(True)
    )
    activity = materialize(
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id", floor_minutes(F.col("event_ts"), _BURST_MINUTES))
        .agg(
            measures.impressions(),
            measures.clicks(),
            F.count_if(F.hour("event_ts") < _NIGHT_END_HOUR).alias("at_night"),
            F.count_if(is_fast_click).alias("hasty"),
        )
        .groupBy("user_id")
        .agg(
            F.max("total_impressions").alias("impression_burst"),
            F.max("total_clicks").alias("click_burst"),
            *sum_columns("total_impressions", "total_clicks", "at_night", "hasty"),
        )
        .join(users.select("user_id", F.lit(1).alias("registered")), "user_id", "full")
        .fillna(0)
    )
    totals = activity.agg(
        *sum_columns("total_impressions", "total_clicks", "at_night", "hasty")
    ).first()

    def z_score(count_col: str, total_col: str) -> Column:
        """Return how many standard deviations a count lies above its expected value at the global rate."""
        expected = F.col(total_col) * (
            totals[count_col] / totals[total_col] if totals[total_col] else 0.0
        )
        return (F.col(count_col) - expected) / F.sqrt(expected + 1)

    signals = {
        "volume": F.col("total_impressions"),
        "impression_burst": F.col("impression_burst"),
        "click_burst": F.col("click_burst"),
        "click_rate": z_score("total_clicks", "total_impressions"),
        "night_activity": z_score("at_night", "total_impressions"),
        "hasty_clicks": z_score("hasty", "total_clicks"),
        "unregistered": 1 - F.col("registered"),
    }
    levels = [
        F.floor(F.log2(1 + F.greatest(value, F.lit(0))) * _LEVELS_PER_DOUBLING).alias(
            name
        )
        for name, value in signals.items()
    ]
    return activity.select(*_USER_COLUMNS, *levels).unpivot(
        _USER_COLUMNS, list(signals), "signal", "level"
    )


def compute_tail_probabilities(levels: DataFrame) -> DataFrame:
    """Return the fraction of users at or above each level. Counts are 64-bit, so a signal has at most 256 levels."""
    signal_window = Window.partitionBy("signal")
    tail_share = safe_divide(
        F.sum("count").over(signal_window.orderBy(F.desc("level"))),
        F.sum("count").over(signal_window),
    )
    return (
        levels.groupBy("signal", "level")
        .count()
        .select("signal", "level", tail_share.alias("tail_share"))
    )


def compute_anomaly_scores(
    levels: DataFrame, tail_probabilities: DataFrame
) -> DataFrame:
    signal_score = F.when(F.col("tail_share") < 1, -F.log2("tail_share"))
    return (
        levels.join(F.broadcast(tail_probabilities), ["signal", "level"])
        .groupBy(*_USER_COLUMNS)
        .agg(
            coalesce_zero(F.sum(signal_score)).alias("anomaly_score"),
            F.max_by(
                "signal", F.when(signal_score > 0, F.struct(signal_score, "signal"))
            ).alias("main_signal"),
        )
    )
