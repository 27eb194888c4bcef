"""Campaign targeting accuracy, audience coverage and frequent interest itemsets."""

import math
from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.measures import (
    cast_decimals_to_double,
    coalesce_zero,
    safe_divide,
)
from clickloom.functions.text import normalize_for_matching
from clickloom.operators.reports import totals
from clickloom.operators.targeting import matchable_interests, with_match_flags
from clickloom.schema import AD_EVENTS, CAMPAIGNS, USER_INTERESTS, USERS
from clickloom.sources.scratch import materialize
from clickloom.sources.tables import read_table, read_tables


def targeting_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on-target impressions and off-target spending for each campaign."""
    return cast_decimals_to_double(
        aggregate_targeting_matches(
            *read_tables(spark, data_dir, AD_EVENTS, CAMPAIGNS, USERS, USER_INTERESTS)
        )
    )


def aggregate_targeting_matches(
    events: DataFrame, campaigns: DataFrame, users: DataFrame, user_interests: DataFrame
) -> DataFrame:
    """Count impressions matching each targeting criterion and all three, evaluated once per user and campaign."""

    def sum_if(name: str, condition: Column) -> Column:
        return coalesce_zero(F.sum(F.when(condition, F.col(name))))

    flagged_totals = with_match_flags(
        totals(events, "campaign_id", "user_id"), campaigns, users, user_interests
    )
    return flagged_totals.groupBy("campaign_id").agg(
        F.sum("total_impressions").alias("total_impressions"),
        sum_if("total_impressions", F.col("age_match")).alias("age_matches"),
        sum_if("total_impressions", F.col("location_match")).alias("location_matches"),
        sum_if("total_impressions", F.col("interest_match")).alias("interest_matches"),
        sum_if("total_impressions", _matches_all_criteria()).alias("full_matches"),
        sum_if("total_spending", ~_matches_all_criteria()).alias("off_target_spending"),
    )


def audience_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the eligible and reached users in each campaign's target audience."""
    return compute_audience_coverage(
        *read_tables(spark, data_dir, AD_EVENTS, CAMPAIGNS, USERS, USER_INTERESTS)
    )


def compute_audience_coverage(
    events: DataFrame, campaigns: DataFrame, users: DataFrame, user_interests: DataFrame
) -> DataFrame:
    """Compute the fraction of eligible users reached by each campaign.

    Distinct targets are joined to user counts per segment and age, which avoids a campaign-to-user join.
    """
    segment_keys = ["location", "interest"]
    target_keys = [*segment_keys, "target_age_min", "target_age_max"]
    user_counts = (
        users.join(matchable_interests(user_interests), "user_id")
        .groupBy(
            normalize_for_matching("user_location").alias("location"), "interest", "age"
        )
        .count()
    )
    targets = campaigns.withColumns(
        {name: normalize_for_matching(f"target_{name}") for name in segment_keys}
    )
    eligible_counts = materialize(
        targets.select(*target_keys)
        .distinct()
        .join(user_counts, segment_keys)
        .where(F.col("age").between(F.col("target_age_min"), F.col("target_age_max")))
        .groupBy(*target_keys)
        .agg(F.sum("count").alias("eligible_users"))
    )
    reached_counts = (
        with_match_flags(
            events.select("campaign_id", "user_id").distinct(),
            campaigns,
            users,
            user_interests,
        )
        .where(_matches_all_criteria())
        .groupBy("campaign_id")
        .agg(F.count("*").alias("reached_users"))
    )
    return (
        targets.join(eligible_counts, target_keys, "left")
        .join(reached_counts, "campaign_id", "left")
        .select(
            "campaign_id",
            *(
                coalesce_zero(name).alias(name)
                for name in ("eligible_users", "reached_users")
            ),
        )
        .withColumn("coverage", safe_divide("reached_users", "eligible_users"))
    )


def interest_itemsets(
    spark: SparkSession,
    data_dir: str,
    min_share: Decimal = Decimal("0.01"),
    min_holders: int = 3,
) -> DataFrame:
    """Find frequent combinations of user interests as candidates for targeting."""
    return find_frequent_itemsets(
        read_table(spark, data_dir, USER_INTERESTS), min_share, min_holders
    )


def find_frequent_itemsets(
    user_interests: DataFrame,
    min_share: Decimal = Decimal("0.01"),
    min_holders: int = 3,
) -> DataFrame:
    """Find frequent itemsets of two or more interests using parallel FP-growth.

    ``lift`` is the ratio of an itemset's observed support to its expected support if interests were independent.
    """
    interests = materialize(matchable_interests(user_interests))
    num_users = interests.select("user_id").distinct().count()
    min_count = max(min_holders, math.ceil(min_share * num_users))
    frequent_items = materialize(
        interests.groupBy("interest")
        .count()
        .where(F.col("count") >= min_count)
        .select("interest", safe_divide("count", F.lit(num_users)).alias("share"))
    )
    baskets = materialize(
        interests.join(frequent_items, "interest")
        .groupBy("user_id")
        .agg(F.collect_list("interest").alias("items"))
    )
    # FPGrowth's threshold is ceil(minSupport * basket count); subtract 0.5 so it rounds to exactly min_count.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / max(baskets.count(), min_count),
        numPartitions=int(
            baskets.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ),
    )
    itemsets = fp_growth.fit(baskets).freqItemsets.where(F.size("items") > 1)
    return (
        itemsets.select(
            F.sort_array("items").alias("items"),
            "freq",
            F.explode("items").alias("interest"),
        )
        .join(frequent_items, "interest")
        .groupBy("items", "freq")
        .agg(F.product("share").alias("expected_share"))
        .select(
            F.array_join("items", ",").alias("interests"),
            F.size("items").alias("set_size"),
            F.col("freq").alias("holders"),
            safe_divide("freq", F.col("expected_share") * num_users).alias("lift"),
        )
    )


def _matches_all_criteria() -> Column:
    return F.col("age_match") & F.col("location_match") & F.col("interest_match")
