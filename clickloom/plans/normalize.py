"""Normalize each feed into a typed table. Keys are not checked, so all versions and duplicates are retained.

Valid rows are written to ``typed_<table>`` with their ``row_id``. Invalid rows are written to
``rejected_<table>`` with their validation errors.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions import parsing
from clickloom.functions.measures import cast_decimals_to_double
from clickloom.functions.times import event_date
from clickloom.operators import admission
from clickloom.operators.normalize import (
    CAMPAIGN_FEED,
    EVENT_FEED,
    USER_FEED,
    Feed,
    explode_feed_interests,
)
from clickloom.schema import (
    AD_EVENTS,
    RAW_AD_EVENTS,
    RAW_CAMPAIGNS,
    RAW_USERS,
    USER_INTERESTS,
    Table,
)
from clickloom.session import run_concurrently
from clickloom.sources.scratch import materialize, temporary_tables
from clickloom.sources.store import Store
from clickloom.sources.tables import read_table


def normalize_campaigns(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Normalize the campaign feed, parsing the targeting criteria into age range, interest and location."""
    return _normalize(Store(spark, destination), data_dir, CAMPAIGN_FEED)


def normalize_users(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Normalize the user feed, dropping the interest list and the sign-up date."""
    return _normalize(Store(spark, destination), data_dir, USER_FEED)


def normalize_ad_events(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Normalize the event feed and partition it by date, dropping the denormalized campaign columns."""
    return _normalize(Store(spark, destination), data_dir, EVENT_FEED)


def explode_user_interests(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Explode the user feed's interest lists into one row per interest."""
    interests_df = admission.flag_invalid(
        explode_feed_interests(read_table(spark, data_dir, RAW_USERS))
    )
    return _publish(Store(spark, destination), USER_INTERESTS, interests_df)


def campaign_targeting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaign feed's successfully parsed targeting criteria, without validating other columns."""
    targeting = F.array(parsing.parse_targeting(F.col("targeting_criteria")))
    parsed_df = read_table(spark, data_dir, RAW_CAMPAIGNS).select(
        "row_id", F.inline(targeting)
    )
    return parsed_df.where(F.col("target_age_min").isNotNull())


def project_ad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the event feed to ``row_id`` and the ten stored columns, parsing only the foreign keys and device."""
    parsed_cols = {
        "user_id": parsing.parse_id(F.col("user_id")),
        "campaign_id": parsing.parse_campaign_name(F.col("campaign_name")),
        "device": parsing.parse_device(F.col("device")),
    }
    return (
        read_table(spark, data_dir, RAW_AD_EVENTS)
        .withColumns(parsed_cols)
        .select("row_id", *AD_EVENTS.columns)
    )


def _normalize(store: Store, data_dir: str, feed: Feed) -> DataFrame:
    with temporary_tables(store.spark):
        validated_df = admission.validate_feed(
            read_table(store.spark, data_dir, feed.raw), feed
        )
        return _publish(store, feed.table, materialize(validated_df))


def _publish(store: Store, table: Table, validated_df: DataFrame) -> DataFrame:
    accepted_df = admission.filter_accepted(validated_df).select(
        "row_id", *table.columns
    )
    output_df, partition_by = (
        (accepted_df.select("*", event_date()), "event_date")
        if table is AD_EVENTS
        else (accepted_df, None)
    )
    with store.transaction():
        typed_df, _ = run_concurrently(
            store.spark,
            partial(store.replace, f"typed_{table.name}", output_df, partition_by),
            partial(
                store.replace,
                admission.rejected_table_name(table),
                admission.get_rejected_rows(validated_df, table),
            ),
        )
    return cast_decimals_to_double(typed_df.select(*accepted_df.columns))
