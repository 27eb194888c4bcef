"""Denormalize users and events by joining them to their related tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions import measures
from clickloom.functions.measures import coalesce_zero
from clickloom.functions.times import event_date
from clickloom.operators.relational import top_k_per_group
from clickloom.schema import AD_EVENTS, USERS


def aggregate_interests(user_interests: DataFrame) -> DataFrame:
    """Return each user's ``interest_count`` and sorted array of ``interests``."""
    return user_interests.groupBy("user_id").agg(
        F.count("*").alias("interest_count"),
        F.sort_array(F.collect_list("interest")).alias("interests"),
    )


def users_with_interests(users: DataFrame, user_interests: DataFrame) -> DataFrame:
    """Add each user's ``interest_count`` and comma-separated ``interests`` (null if they have none)."""
    return users.join(
        aggregate_interests(user_interests), "user_id", "left"
    ).withColumns(
        {
            "interest_count": coalesce_zero("interest_count"),
            "interests": F.array_join("interests", ","),
        }
    )


def wide_events(events: DataFrame, campaigns: DataFrame, users: DataFrame) -> DataFrame:
    """Enrich every event with its date and its campaign and user attributes, which are null if unmatched."""
    campaign_columns = [
        "advertiser_name",
        "campaign_name",
        "ad_slot_size",
        "target_location",
    ]
    joined = events.join(campaigns, "campaign_id", "left").join(
        users, "user_id", "left"
    )
    return joined.select(
        *AD_EVENTS.columns,
        event_date(),
        *campaign_columns,
        "age",
        "gender",
        "user_location",
    )


def build_engagement_documents(
    users: DataFrame, user_interests: DataFrame, events: DataFrame, max_clicks: int = 5
) -> DataFrame:
    """Build one nested row per user with their profile, interests, totals and latest clicks, newest first."""
    activity = events.groupBy("user_id").agg(
        measures.impressions(), measures.clicks(), F.max("event_ts").alias("last_seen")
    )
    latest_clicks = top_k_per_group(
        events.where("was_clicked"),
        ["user_id"],
        [F.desc("event_ts"), "event_id"],
        max_clicks,
        "recency",
    )
    click = F.struct(
        "recency", "event_id", "campaign_id", "event_ts", "device", "ad_revenue"
    )
    click_lists = latest_clicks.groupBy("user_id").agg(
        F.sort_array(F.collect_list(click)).alias("latest_clicks")
    )
    counts = (
        coalesce_zero(name).alias(name)
        for name in ("total_impressions", "total_clicks")
    )
    return (
        users.join(aggregate_interests(user_interests), "user_id", "left")
        .join(activity, "user_id", "left")
        .join(click_lists, "user_id", "left")
        .select(
            *USERS.columns,
            F.coalesce("interests", F.array()).alias("interests"),
            F.struct(*counts, "last_seen").alias("totals"),
            F.coalesce("latest_clicks", F.array()).alias("latest_clicks"),
        )
    )
