"""Streaming ingestion of the ad event and campaign feeds."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clickloom.functions.measures import cast_decimals_to_double
from clickloom.functions.times import event_date
from clickloom.operators import admission
from clickloom.operators.admission import ForeignKeyConstraint, PrimaryKey
from clickloom.operators.merge import get_latest_versions
from clickloom.operators.normalize import CAMPAIGN_FEED, EVENT_FEED
from clickloom.schema import AD_EVENTS, CAMPAIGNS, RAW_AD_EVENTS, RAW_CAMPAIGNS, USERS
from clickloom.session import run_concurrently
from clickloom.sources.store import Store
from clickloom.sources.tables import read_table, read_tables
from clickloom.streaming.batches import publish_batches
from clickloom.streaming.replay import DEFAULT_BATCHES, replay


def stream_load_ad_events(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the event feed through the streaming loader and return the stored events."""
    users, campaigns = read_tables(spark, data_dir, USERS, CAMPAIGNS)
    job = partial(event_loader, users=users, campaigns=campaigns)
    store = replay(
        spark,
        "event_load",
        data_dir,
        RAW_AD_EVENTS,
        "row_id",
        job,
        destination,
        batches,
    )
    return cast_decimals_to_double(store.read(AD_EVENTS.name).drop("event_date"))


def event_loader(
    feed: DataFrame, destination: str, users: DataFrame, campaigns: DataFrame
) -> DataStreamWriter:
    """Append the first valid row per event, partitioned by date, and quarantine the rest with a rejection reason.

    Rows are deduplicated against the target table rather than streaming state, so duplicates are
    detected no matter how late they arrive. The feed must arrive in ``row_id`` order.
    """

    def load_batch(store: Store, batch_df: DataFrame) -> None:
        existing_events = (
            store.read(AD_EVENTS.name) if AD_EVENTS.name in store else batch_df.limit(0)
        )
        # Check foreign keys before deduplicating so an orphan row cannot displace a later valid row.
        batch_df = admission.enforce_constraints(
            batch_df,
            ForeignKeyConstraint(USERS.key, users),
            ForeignKeyConstraint(CAMPAIGNS.key, campaigns),
        )
        batch_df = admission.enforce_constraints(
            batch_df, PrimaryKey(AD_EVENTS.key, existing_events, keep_lowest="row_id")
        )
        new_events = admission.filter_accepted(batch_df).select(
            *AD_EVENTS.columns, "row_id", event_date()
        )
        run_concurrently(
            store.spark,
            partial(
                store.append, AD_EVENTS.name, new_events, partition_by="event_date"
            ),
            partial(
                store.append,
                admission.rejected_table_name(AD_EVENTS),
                admission.get_rejected_rows(batch_df, AD_EVENTS),
            ),
        )

    return publish_batches(
        admission.validate_feed(feed, EVENT_FEED),
        destination,
        "event_loader",
        load_batch,
    )


def stream_upsert_campaigns(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the campaign feed as upserts into a copy of the campaigns table and return the result."""
    job = partial(campaign_upserter, campaigns=read_table(spark, data_dir, CAMPAIGNS))
    store = replay(
        spark,
        "campaign_upsert",
        data_dir,
        RAW_CAMPAIGNS,
        "received_at",
        job,
        destination,
        batches,
    )
    return cast_decimals_to_double(store.read(CAMPAIGNS.name))


def campaign_upserter(
    feed: DataFrame, destination: str, campaigns: DataFrame
) -> DataStreamWriter:
    """Upsert each campaign's valid feed row with the highest ``row_id`` into a table seeded from ``campaigns``.

    Each micro-batch writes only its own rows, with ``row_id`` stored as ``source_row_id``. Reads return
    the highest version per campaign, so a late-arriving row cannot overwrite a newer one.
    """
    columns = [*CAMPAIGNS.columns, F.col("row_id").alias("source_row_id")]

    def upsert_batch(store: Store, batch_df: DataFrame) -> None:
        if "campaign_upserter" not in store.progress:
            store.replace(
                CAMPAIGNS.name,
                campaigns.withColumn("row_id", F.lit(None).cast("long")).select(
                    *columns
                ),
            )
        updates = get_latest_versions(
            admission.filter_accepted(batch_df), CAMPAIGNS
        ).select(*columns)
        run_concurrently(
            store.spark,
            partial(
                store.upsert,
                CAMPAIGNS.name,
                updates,
                CAMPAIGNS.key,
                latest_by="source_row_id",
            ),
            partial(
                store.append,
                admission.rejected_table_name(CAMPAIGNS),
                admission.get_rejected_rows(batch_df, CAMPAIGNS),
            ),
        )

    return publish_batches(
        admission.validate_feed(feed, CAMPAIGN_FEED),
        destination,
        "campaign_upserter",
        upsert_batch,
    )
