"""Audience reach, overlap, similarity and expansion for campaigns and advertisers."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.measures import safe_divide
from clickloom.operators.bloom import apply_bloom_filter
from clickloom.operators.graph import BipartiteGraph
from clickloom.operators.pairs import grid_join
from clickloom.operators.reports import filter_identified_events
from clickloom.operators.sequences import Sequences, row_number, running_sum
from clickloom.schema import AD_EVENTS, CAMPAIGNS
from clickloom.sources.scratch import materialize
from clickloom.sources.tables import read_table, read_tables

_BITS_PER_USER = 64
# Prefix filtering can skip up to (required overlap - 1) users per campaign. Only heavy users, those above
# the campaign threshold, are skipped beyond the ratio: joining on a few more leaves fewer pairs to verify.
_HEAVY_USER_CAMPAIGN_THRESHOLD = 64
_PREFIX_SKIP_RATIO = 0.8


def reach_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each campaign's reach (distinct users) and frequency (impressions per user)."""
    return compute_reach_frequency(read_table(spark, data_dir, AD_EVENTS))


def compute_reach_frequency(events: DataFrame) -> DataFrame:
    frequency = F.col("count")
    return (
        filter_identified_events(events)
        .groupBy("campaign_id", "user_id")
        .count()
        .groupBy("campaign_id")
        .agg(
            F.count("*").alias("reached_users"),
            F.avg(frequency).alias("mean_frequency"),
            F.max(frequency).alias("max_frequency"),
            F.count_if(frequency == 1).alias("seen_once"),
            F.count_if(frequency == 2).alias("seen_twice"),
            F.count_if(frequency > 2).alias("seen_more"),
        )
    )


def advertiser_audience_overlap(
    spark: SparkSession, data_dir: str, k: int = 20
) -> DataFrame:
    """Report pairwise audience overlap among the top ``k`` advertisers by reach."""
    return compute_top_advertiser_overlap(
        *read_tables(spark, data_dir, AD_EVENTS, CAMPAIGNS), k
    )


def compute_top_advertiser_overlap(
    events: DataFrame, campaigns: DataFrame, k: int = 20
) -> DataFrame:
    """Compute exact overlaps without a self-join, using a per-user bitmask with one bit per top advertiser."""
    if k > _BITS_PER_USER:
        raise ValueError(f"at most {_BITS_PER_USER} advertisers can be compared")
    audiences = materialize(
        filter_identified_events(events)
        .join(campaigns, "campaign_id")
        .select("advertiser_name", "user_id")
        .distinct()
    )
    top_advertisers = (
        audiences.groupBy("advertiser_name")
        .count()
        .orderBy(F.desc("count"), "advertiser_name")
        .limit(k)
    )
    reach = dict(sorted(top_advertisers.collect()))
    names = F.lit(list(reach)).cast("array<string>")
    sizes = F.lit(list(reach.values())).cast("array<bigint>")

    bit_index = (F.array_position(names, F.col("advertiser_name")) - 1).cast("int")
    bitmask_counts = (
        audiences.where(bit_index >= 0)
        .groupBy("user_id")
        .agg(
            F.bit_or(
                F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
            ).alias("bits")
        )
        .groupBy("bits")
        .count()
    )
    a, b = F.col("a"), F.col("b")
    users_in_a = F.col("count") * F.getbit("bits", a)
    overlap_matrix = (
        bitmask_counts.select("*", F.posexplode(names).alias("a", "advertiser_a"))
        .groupBy("a", "advertiser_a")
        .agg(
            F.array(
                *(
                    F.sum(users_in_a * F.getbit("bits", F.lit(index)))
                    for index in range(k)
                )
            ).alias("shared")
        )
        .select("*", F.posexplode("shared").alias("b", "shared_users"))
    )
    return overlap_matrix.where((a < b) & (b < len(reach))).select(
        "advertiser_a",
        F.get(names, b).alias("advertiser_b"),
        F.get(sizes, a).alias("users_a"),
        F.get(sizes, b).alias("users_b"),
        "shared_users",
        safe_divide(
            "shared_users", F.get(sizes, a) + F.get(sizes, b) - F.col("shared_users")
        ).alias("jaccard"),
    )


def similar_campaign_audiences(
    spark: SparkSession, data_dir: str, min_jaccard: float = 0.5, min_users: int = 10
) -> DataFrame:
    """Find pairs of campaigns that have similar audiences and therefore bid against each other."""
    return find_similar_audiences(
        read_table(spark, data_dir, AD_EVENTS), min_jaccard, min_users
    )


def find_similar_audiences(
    events: DataFrame, min_jaccard: float = 0.5, min_users: int = 10
) -> DataFrame:
    """Return all campaign pairs at or above ``min_jaccard``, using a lossless filter and exact verification."""
    campaign_users = materialize(
        filter_identified_events(events).select("campaign_id", "user_id").distinct()
    )
    audience_sizes = materialize(
        campaign_users.groupBy("campaign_id")
        .agg(F.count("*").alias("size"))
        .where(F.col("size") >= min_users)
    )
    shared_users = materialize(
        campaign_users.groupBy("user_id")
        .agg((-F.count("*")).alias("rarity"))
        .where(F.col("rarity") < -1)
    )
    members = materialize(
        campaign_users.join(audience_sizes, "campaign_id").join(shared_users, "user_id")
    )
    candidates = materialize(_candidate_pairs(members, min_jaccard))

    def get_audience(side: str) -> DataFrame:
        return apply_bloom_filter(
            members.select(F.col("campaign_id").alias(side), "user_id"),
            candidates,
            [side],
        )

    overlap = F.count("*")
    jaccard = safe_divide(overlap, F.first("both_sizes") - overlap)
    return (
        candidates.join(get_audience("smaller"), "smaller")
        .join(get_audience("larger"), ["larger", "user_id"])
        .groupBy(
            F.least("smaller", "larger").alias("campaign_a"),
            F.greatest("smaller", "larger").alias("campaign_b"),
        )
        .agg(overlap.alias("shared_users"), jaccard.alias("jaccard"))
        .where(F.col("jaccard") >= min_jaccard)
    )


def _candidate_pairs(members: DataFrame, min_jaccard: float) -> DataFrame:
    """Generate candidate campaign pairs using prefix, length and positional filtering (Xiao et al., 2008).

    Joining on heavy users would pair all their campaigns, so each campaign skips its most frequent
    users. It skips fewer than the required overlap, so a similar pair still matches on a rarer user.
    The smaller campaign needs a higher overlap ratio and skips more, so bots generate pairs only when
    they alone make the smaller campaigns similar to each other. Only campaigns of comparable size
    are joined.

    A pair is kept if its matched users plus an upper bound on its skipped overlap reach the threshold.
    All campaigns use the same user ordering, so the one that skips the rarest unmatched shared user
    skips all of them. This prunes pairs with a few chance matches, whose verification costs a row per user.
    """
    size, position = F.col("size"), F.col("place")
    # Size classes are slightly wider than the allowed size ratio, so rounding cannot put a pair two classes apart.
    size_class = F.floor(F.log(size) / math.log(1.001 / min_jaccard)).alias(
        "size_class"
    )

    def skip_count(min_overlap_ratio: float) -> Column:
        """Return the number of users to skip. Heavy users sort first, so it is constant on all unskipped rows."""
        min_overlap = size * min_overlap_ratio * (1 - 1e-9)
        return F.least(
            F.ceil(min_overlap) - 1,
            F.greatest(F.floor(min_overlap * _PREFIX_SKIP_RATIO), "busy_so_far"),
        )

    def select_prefix(
        side: str, min_overlap_ratio: float, size_classes: Column
    ) -> DataFrame:
        skipped = skip_count(min_overlap_ratio)
        side_columns = (
            F.col("campaign_id").alias(side),
            size.alias(f"{side}_size"),
            skipped.alias(f"{side}_held"),
        )
        return prefixes.where(position > skipped).select(
            "user_id", size_classes, *side_columns, position.alias(f"{side}_place")
        )

    is_heavy_user = (F.col("rarity") < -_HEAVY_USER_CAMPAIGN_THRESHOLD).cast("int")
    ordered = Sequences.of(members, ["campaign_id"], ["rarity", "user_id"])
    ranked = ordered.with_columns(
        place=row_number(), busy_so_far=running_sum(is_heavy_user)
    ).rows
    prefix_columns = "campaign_id", "user_id", size, size_class, position, "busy_so_far"
    prefixes = materialize(
        ranked.where(position > skip_count(min_jaccard)).select(*prefix_columns)
    )
    same_and_next_class = F.explode(
        F.array("size_class", F.col("size_class") + 1)
    ).alias("size_class")
    smaller = select_prefix(
        "smaller", 2 * min_jaccard / (1 + min_jaccard), same_and_next_class
    )
    larger = select_prefix("larger", min_jaccard, F.col("size_class"))
    combined_size = F.col("smaller_size") + F.col("larger_size")
    max_skipped_overlap = F.least(
        F.greatest("smaller_held", "larger_held"),
        F.least("smaller_place", "larger_place") - 1,
    )
    return (
        grid_join(smaller, larger, ["user_id", "size_class"])
        .where(F.struct("smaller_size", "smaller") < F.struct("larger_size", "larger"))
        .where(safe_divide("smaller_size", "larger_size") >= min_jaccard)
        .groupBy("smaller", "larger", combined_size.alias("both_sizes"))
        .agg((F.count("*") + F.min(max_skipped_overlap)).alias("at_most"))
        .where(
            safe_divide("at_most", F.col("both_sizes") - F.col("at_most"))
            >= min_jaccard
        )
        .drop("at_most")
    )


def audience_expansion(
    spark: SparkSession,
    data_dir: str,
    campaign_id: int | None = None,
    iterations: int = 10,
) -> DataFrame:
    """Score users by click-graph proximity to a campaign's clickers. Defaults to the campaign with most clickers."""
    return compute_personalized_pagerank(
        read_table(spark, data_dir, AD_EVENTS), campaign_id, iterations
    )


def compute_personalized_pagerank(
    events: DataFrame,
    campaign_id: int | None = None,
    iterations: int = 10,
    restart_prob: float = 0.15,
) -> DataFrame:
    """Run personalised PageRank on the click graph, seeded with the campaign's clickers. Scores sum to 1."""
    edges = (
        filter_identified_events(events)
        .where("was_clicked")
        .select("user_id", "campaign_id")
        .distinct()
    )
    graph = BipartiteGraph(edges, ("user_id", "campaign_id"))
    campaigns = graph.nodes["campaign_id"]
    if campaign_id is not None:
        campaigns = campaigns.where(F.col("campaign_id") == campaign_id)
    seed = campaigns.orderBy(F.desc("campaign_id_degree"), "campaign_id").first()
    is_seed_user = F.bool_or(
        F.col("campaign_id") == seed.campaign_id if seed else F.lit(False)
    )
    seed_score = is_seed_user.cast("double") / (seed.campaign_id_degree if seed else 1)

    def propagate_scores(scores: DataFrame) -> DataFrame:
        weights = graph.send(
            scores, "user_id", weight=F.sum(F.col("score") / F.col("user_id_degree"))
        )
        incoming = F.sum(F.col("weight") / F.col("campaign_id_degree"))
        return graph.send(
            weights,
            "campaign_id",
            is_starting=is_seed_user,
            score=incoming * (1 - restart_prob) + seed_score * restart_prob,
        )

    scores = graph.iterate(
        graph.gather("user_id", is_starting=is_seed_user, score=seed_score),
        propagate_scores,
        iterations,
    )
    return scores.select("user_id", "is_starting", "score")
