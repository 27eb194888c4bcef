"""Recommend campaigns based on clicks from users with the same interest affinities."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.measures import safe_divide
from clickloom.functions.text import normalize_for_matching
from clickloom.functions.times import DEFAULT_ANCHOR, subtract_months
from clickloom.operators.relational import top_k_per_group
from clickloom.operators.reports import (
    events_before,
    events_since,
    filter_identified_events,
)
from clickloom.operators.sequences import Sequences, row_number
from clickloom.schema import AD_EVENTS, CAMPAIGNS
from clickloom.sources.scratch import materialize, temporary_tables
from clickloom.sources.store import Store
from clickloom.sources.tables import read_tables

RECOMMENDATIONS_TABLE = "campaign_recommendations"
RECOMMENDATION_QUALITY_TABLE = "recommendation_quality"
# Sentinel for the affinity shared by all users with clicks. A normalized campaign interest is never empty.
_GLOBAL_AFFINITY = ""


def campaign_recommendations(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    anchor: datetime = DEFAULT_ANCHOR,
    k: int = 5,
) -> DataFrame:
    """Recommend campaigns that a user has not clicked, based on clicks before the trailing month.

    Also publishes ``recommendation_quality``: how many recommendations were clicked in the trailing month.
    """
    events, campaigns = read_tables(spark, data_dir, AD_EVENTS, CAMPAIGNS)
    store = Store(spark, destination)
    cutoff = subtract_months(anchor)
    with temporary_tables(spark), store.transaction():
        recommendations = recommend(
            _get_distinct_clicks(events_before(events, cutoff)),
            campaigns,
            cutoff.date() + timedelta(days=1),
            k,
        )
        published = store.replace(RECOMMENDATIONS_TABLE, recommendations)
        holdout_clicks = _get_distinct_clicks(events_since(events, cutoff)).withColumn(
            "hit", F.lit(True)
        )
        labeled = published.join(holdout_clicks, ["user_id", "campaign_id"], "left")
        quality = labeled.agg(
            F.count("*").alias("recommendations"), F.count("hit").alias("hits")
        )
        store.replace(RECOMMENDATION_QUALITY_TABLE, quality)
    return published


def recommend(
    clicks: DataFrame, campaigns: DataFrame, min_end_date: date, k: int = 5
) -> DataFrame:
    """For each user with clicks, return the top ``k`` campaigns that only other users clicked.

    Only campaigns ending on or after ``min_end_date`` are eligible.

    Users who clicked campaigns targeting the same interest share an *affinity* (the ``taste`` column).
    A campaign's popularity within an affinity (``appeal``) is the fraction of those users who clicked it.
    Its score for a user is its maximum popularity across that user's affinities, each weighted by its
    share of the user's clicks. The global affinity has the lowest weight and acts as a fallback so that
    every campaign has a score.

    This avoids a cross join of users and campaigns. For a user with ``n`` clicks, the top ``k`` are always
    among the top ``n + k`` of each of their affinities, so limiting candidates to those is exact.
    """
    clicks = materialize(
        clicks.join(campaigns, "campaign_id", "left").select(
            "user_id",
            "campaign_id",
            normalize_for_matching("target_interest").alias("taste"),
            (F.col("campaign_end_date") >= min_end_date).alias("available"),
        )
    )
    affinities = materialize(_compute_user_affinities(clicks))
    rankings = materialize(_rank_campaigns_by_affinity(clicks, affinities))
    scored = (
        affinities.join(materialize(_generate_candidate_ranks(clicks, k)), "user_id")
        .join(rankings, ["taste", "place"])
        .groupBy("user_id", "campaign_id")
        .agg(F.max(F.col("weight") * F.col("appeal")).alias("score"))
        .join(clicks, ["user_id", "campaign_id"], "left_anti")
    )
    top_k = top_k_per_group(
        scored, ["user_id"], [F.desc("score"), "campaign_id"], k, "rank_no"
    )
    return top_k.select("user_id", "rank_no", "campaign_id", "score")


def _get_distinct_clicks(events: DataFrame) -> DataFrame:
    return (
        filter_identified_events(events)
        .where("was_clicked")
        .select("user_id", "campaign_id")
        .distinct()
    )


def _compute_user_affinities(clicks: DataFrame) -> DataFrame:
    """Return each user's affinities with their ``weight``. The global affinity counts as half a click."""
    click_counts = clicks.groupBy("user_id").agg(F.count("*").alias("clicked"))
    interest_affinities = (
        clicks.dropna(subset="taste")
        .groupBy("user_id", "taste")
        .count()
        .join(click_counts, "user_id")
    )
    global_affinities = click_counts.withColumns(
        {"taste": F.lit(_GLOBAL_AFFINITY), "count": F.lit(0.5)}
    )
    return interest_affinities.unionByName(global_affinities).select(
        "user_id", "taste", safe_divide("count", "clicked").alias("weight")
    )


def _generate_candidate_ranks(clicks: DataFrame, k: int) -> DataFrame:
    """Generate ranks 1 to ``n + k`` for a user with ``n`` clicks. Each click row emits one rank beyond ``k``."""
    click_no = F.col("click_no")
    ranks = F.explode(
        F.sequence(F.when(click_no == 1, 1).otherwise(click_no + k), click_no + k)
    )
    numbered = Sequences.of(clicks, ["user_id"], ["campaign_id"]).with_columns(
        click_no=row_number()
    )
    return numbered.rows.select("user_id", ranks.alias("place"))


def _rank_campaigns_by_affinity(clicks: DataFrame, affinities: DataFrame) -> DataFrame:
    """Return popularity (``appeal``) and rank (``place``) of the available campaigns each affinity's users clicked."""
    click_counts = materialize(
        affinities.join(
            clicks.where("available").select("user_id", "campaign_id"), "user_id"
        )
        .groupBy("taste", "campaign_id")
        .agg(F.count("*").alias("clickers"), (-F.count("*")).alias("obscurity"))
    )
    ranked = (
        Sequences.of(click_counts, ["taste"], ["obscurity", "campaign_id"])
        .join(materialize(affinities.groupBy("taste").agg(F.count("*").alias("users"))))
        .with_columns(place=row_number())
    )
    return ranked.rows.select(
        "taste",
        "place",
        "campaign_id",
        safe_divide("clickers", "users").alias("appeal"),
    )
