"""Invalid traffic detection: click bursts, duplicate impressions and coordinated click rings."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.measures import cast_decimals_to_double, coalesce_zero
from clickloom.functions.times import floor_minutes
from clickloom.operators.graph import symmetrize_edges, connected_components
from clickloom.operators.pairs import grid_join
from clickloom.operators.relational import top_k_per_group
from clickloom.operators.reports import filter_identified_events
from clickloom.operators.sequences import Sequences, previous, running_sum
from clickloom.schema import AD_EVENTS
from clickloom.sources.scratch import materialize
from clickloom.sources.tables import read_table

_CAMPAIGN_MINUTE_KEY = ["campaign_id", "minute"]
# Maximum number of users in a campaign-minute bucket for which user pairs are enumerated.
_MAX_SMALL_GROUP_SIZE = 16


def click_bursts(
    spark: SparkSession, data_dir: str, minutes: int = 10, min_clicks: int = 5
) -> DataFrame:
    """Find users who click many ads within minutes, which inflates click rates and the top-user report."""
    return cast_decimals_to_double(
        detect_click_bursts(
            read_table(spark, data_dir, AD_EVENTS),
            timedelta(minutes=minutes),
            min_clicks,
        )
    )


def detect_click_bursts(
    events: DataFrame, period: timedelta, min_clicks: int
) -> DataFrame:
    """Return users with at least ``min_clicks`` clicks in a trailing window of ``period``, bounds inclusive.

    Each click emits +1 at its event time and -1 just after the period, so one running sum gives every
    window's count. A sliding frame would recount for each click, which is quadratic for a bot.
    """
    is_entry = F.col("change") > 0
    event_ts = F.col("event_ts")
    deltas = (
        events.where(F.col("was_clicked") & F.col("user_id").isNotNull())
        .withColumn("change", F.explode(F.lit([1, -1])))
        .withColumn(
            "at",
            F.when(is_entry, event_ts).otherwise(
                event_ts + (period + timedelta(microseconds=1))
            ),
        )
        .groupBy("user_id", "at")
        .agg(
            F.sum("change").alias("net_change"),
            F.count_if(is_entry).alias("clicks"),
            F.sum(F.when(is_entry, F.col("ad_cost"))).alias("cost"),
        )
    )
    bursts = Sequences.of(materialize(deltas), ["user_id"], ["at"]).with_columns(
        burst=running_sum("net_change")
    )
    is_flagged = F.col("burst") >= min_clicks
    per_user = bursts.rows.where(F.col("clicks") > 0).groupBy("user_id")
    return per_user.agg(
        F.max("burst").alias("peak_clicks"),
        F.min_by("at", F.struct(-F.col("burst"), "at")).alias("peak_at"),
        F.sum(F.when(is_flagged, F.col("clicks"))).alias("flagged_clicks"),
        F.sum(F.when(is_flagged, F.col("cost"))).alias("flagged_spending"),
        F.sum("clicks").alias("total_clicks"),
    ).where(F.col("peak_clicks") >= min_clicks)


def double_fired_impressions(
    spark: SparkSession, data_dir: str, seconds: float = 2
) -> DataFrame:
    """Find duplicate impressions recorded under a new event ID, which advertisers pay for twice."""
    return cast_decimals_to_double(
        find_repeated_impressions(
            read_table(spark, data_dir, AD_EVENTS), timedelta(seconds=seconds)
        )
    )


def find_repeated_impressions(events: DataFrame, max_gap: timedelta) -> DataFrame:
    """Return duplicate events, each with the ID of the first event in its run.

    A duplicate follows an event with the same user, campaign, device and bid within ``max_gap``.
    """
    is_duplicate = F.coalesce(
        F.col("event_ts") <= F.col("previous_ts") + max_gap, F.lit(False)
    )
    runs = (
        Sequences.of(
            filter_identified_events(events),
            ["user_id", "campaign_id", "device", "bid_amount"],
            ["event_ts", "event_id"],
        )
        .with_columns(previous_ts=previous("event_ts"))
        .with_columns(
            original_event_id=previous(F.when(~is_duplicate, F.col("event_id")))
        )
    )
    return runs.rows.where(is_duplicate).select(
        "event_id", "original_event_id", "campaign_id", "ad_cost"
    )


def click_rings(
    spark: SparkSession, data_dir: str, min_campaigns: int = 3
) -> DataFrame:
    """Group users who repeatedly click the same campaigns in the same minute."""
    return detect_click_rings(read_table(spark, data_dir, AD_EVENTS), min_campaigns)


def detect_click_rings(events: DataFrame, min_campaigns: int = 3) -> DataFrame:
    """Find connected components of users linked by same-minute clicks on at least ``min_campaigns`` campaigns.

    Clicks are bucketed by campaign and minute. Users with identical sets of large buckets, such as bots
    run by one script, are collapsed into a group (the ``squad`` column). A group's members are all linked
    to each other and to the same other groups, so those edges are counted from group sizes. User pairs
    are enumerated only for small buckets.
    """
    clicks = _find_shared_campaign_minutes(events)
    large_buckets = clicks.where(F.col("crowd") > _MAX_SMALL_GROUP_SIZE)
    small_buckets = clicks.where(F.col("crowd") <= _MAX_SMALL_GROUP_SIZE)
    members, groups = _group_users_by_click_pattern(large_buckets, min_campaigns)
    group_clicks = materialize(
        large_buckets.withColumnRenamed("user_id", "squad").join(groups, "squad")
    )
    group_edges = materialize(_find_linked_groups(group_clicks, min_campaigns))
    user_edges = materialize(
        _find_linked_users(small_buckets, large_buckets, min_campaigns)
    )

    group_sizes = groups.select(F.col("squad").alias("neighbour"), "members")
    neighbour_sizes = (
        symmetrize_edges(group_edges)
        .join(group_sizes, "neighbour")
        .select(F.col("node").alias("squad"), "members")
    )
    internal_degrees = groups.select("squad", F.col("members") - 1)
    group_degrees = (
        neighbour_sizes.union(internal_degrees)
        .groupBy("squad")
        .agg(F.sum("members").alias("linked_users"))
    )
    member_degrees = members.join(materialize(group_degrees), "squad").select(
        "user_id", "linked_users"
    )
    user_edge_counts = symmetrize_edges(user_edges).select("node", F.lit(1))
    degrees = (
        member_degrees.union(user_edge_counts)
        .groupBy("user_id")
        .agg(F.sum("linked_users").alias("linked_users"))
    )

    edges = group_edges.union(user_edges).union(
        members.where(F.col("user_id") != F.col("squad"))
    )
    components = connected_components(edges).withColumnRenamed("node", "user_id")
    ring_aggregates = F.min("user_id").alias("ring_id"), F.count("*").alias("ring_size")
    ring_totals = components.groupBy("component").agg(*ring_aggregates)
    ring_members = materialize(components.join(degrees, "user_id")).join(
        materialize(ring_totals), "component"
    )
    return ring_members.select("user_id", "ring_id", "ring_size", "linked_users")


def _find_linked_users(
    small_buckets: DataFrame, large_buckets: DataFrame, min_campaigns: int
) -> DataFrame:
    """Return user pairs that reach ``min_campaigns`` only when their small buckets are included."""
    large_bucket_counts = materialize(large_buckets.groupBy("user_id").count())
    order_key = F.struct(coalesce_zero("count").alias("crowded"), "user_id").alias(
        "light"
    )
    keyed_clicks = materialize(
        small_buckets.join(large_bucket_counts, "user_id", "left").select(
            *_CAMPAIGN_MINUTE_KEY, order_key
        )
    )
    small_bucket_matches = materialize(
        keyed_clicks.join(
            keyed_clicks.withColumnRenamed("light", "heavy"), _CAMPAIGN_MINUTE_KEY
        )
        .where(F.col("light") < F.col("heavy"))
        .select("light.*", F.col("heavy.user_id").alias("other"), "campaign_id")
    )
    pair_key = ["user_id", "other"]
    large_bucket_matches = (
        small_bucket_matches.where("crowded > 0")
        .select(*pair_key)
        .distinct()
        .join(large_buckets, "user_id")
        .join(
            large_buckets.select(
                F.col("user_id").alias("other"), *_CAMPAIGN_MINUTE_KEY
            ),
            ["other", *_CAMPAIGN_MINUTE_KEY],
        )
        .select(
            *pair_key, "campaign_id", F.col("campaign_id").alias("crowded_campaign")
        )
    )
    is_new_edge = (F.count_distinct("campaign_id") >= min_campaigns) & (
        F.count_distinct("crowded_campaign") < min_campaigns
    )
    matches = small_bucket_matches.select(*pair_key, "campaign_id").unionByName(
        large_bucket_matches, allowMissingColumns=True
    )
    return (
        matches.groupBy(*pair_key)
        .agg(is_new_edge.alias("is_new"))
        .where("is_new")
        .select(*pair_key)
    )


def _find_shared_campaign_minutes(events: DataFrame) -> DataFrame:
    """Return the distinct clickers in each multi-user campaign-minute bucket, with the user count as ``crowd``."""
    minute = floor_minutes(F.col("event_ts"), 1).alias("minute")
    clicks = materialize(
        filter_identified_events(events)
        .where("was_clicked")
        .select("user_id", "campaign_id", minute)
        .distinct()
    )
    bucket_sizes = materialize(
        clicks.groupBy(*_CAMPAIGN_MINUTE_KEY)
        .agg(F.count("*").alias("crowd"))
        .where(F.col("crowd") > 1)
    )
    return materialize(clicks.join(bucket_sizes, _CAMPAIGN_MINUTE_KEY))


def _group_users_by_click_pattern(
    clicks: DataFrame, min_campaigns: int
) -> tuple[DataFrame, DataFrame]:
    """Return the group (``squad``) of each user with at least ``min_campaigns`` campaigns, and one row per group.

    Identical bucket sets are matched by a 128-bit digest. A group's ID is its smallest user ID.
    """
    digest = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), *_CAMPAIGN_MINUTE_KEY)) for seed in (1, 2))
    )
    members = materialize(
        clicks.groupBy("user_id")
        .agg(
            digest.alias("digest"),
            F.count("*").alias("occasions"),
            F.count_distinct("campaign_id").alias("campaigns"),
        )
        .where(F.col("campaigns") >= min_campaigns)
    )
    groups = materialize(
        members.groupBy("digest").agg(
            F.min("user_id").alias("squad"),
            F.count("*").alias("members"),
            F.max("occasions").alias("occasions"),
        )
    )
    return (
        materialize(members.join(groups, "digest").select("user_id", "squad")),
        groups,
    )


def _find_linked_groups(clicks: DataFrame, min_campaigns: int) -> DataFrame:
    """Return all pairs of groups that share buckets on at least ``min_campaigns`` campaigns.

    Prefix filtering skips each group's ``min_campaigns - 1`` highest-volume campaigns. A linked pair
    still matches on its lowest-volume shared campaign, so no edge is missed, and the largest buckets
    generate no pairs. Candidates are then verified starting from the group with fewer buckets.
    """
    campaign_volumes = materialize(
        clicks.groupBy("campaign_id").agg(F.sum("crowd").alias("crowding"))
    )
    campaigns = (
        clicks.select("squad", "campaign_id")
        .distinct()
        .join(campaign_volumes, "campaign_id")
    )
    skipped = top_k_per_group(
        campaigns,
        ["squad"],
        [F.desc("crowding"), "campaign_id"],
        min_campaigns - 1,
        "place",
    )
    prefixes = materialize(
        clicks.join(skipped, ["squad", "campaign_id"], "left_anti").select(
            *_CAMPAIGN_MINUTE_KEY, F.struct("occasions", "squad").alias("light")
        )
    )
    candidates = (
        grid_join(
            prefixes, prefixes.withColumnRenamed("light", "heavy"), _CAMPAIGN_MINUTE_KEY
        )
        .where(F.col("light") < F.col("heavy"))
        .select("light.squad", F.col("heavy.squad").alias("other"))
        .distinct()
    )
    return (
        candidates.join(clicks.select("squad", *_CAMPAIGN_MINUTE_KEY), "squad")
        .join(
            clicks.select(F.col("squad").alias("other"), *_CAMPAIGN_MINUTE_KEY),
            ["other", *_CAMPAIGN_MINUTE_KEY],
        )
        .groupBy("squad", "other")
        .agg(F.count_distinct("campaign_id").alias("campaigns"))
        .where(F.col("campaigns") >= min_campaigns)
        .select("squad", "other")
    )
