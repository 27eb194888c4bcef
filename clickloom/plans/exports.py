"""Export the tables for downstream tools: as one wide table, as JSON documents, or to a SQL database."""

import uuid
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.measures import cast_decimals_to_double, coalesce_zero
from clickloom.operators import profiles
from clickloom.operators.relational import count_rows_by_tag, tag_rows
from clickloom.schema import AD_EVENTS, CAMPAIGNS, STORED_TABLES, USER_INTERESTS, USERS
from clickloom.sources.jdbc import Database, embedded_database
from clickloom.sources.scratch import materialize
from clickloom.sources.store import Store
from clickloom.sources.tables import read_tables, replace_rows

WIDE_EVENTS = "wide_events"
ENGAGEMENT_DOCUMENTS = "user_engagement_documents"
IMPORT_COUNTS = "import_counts"
# Config key for the round trip's JDBC URL, used when the caller does not pass one.
JDBC_URL_CONF = "spark.clickloom.jdbc.url"


def users_with_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user with a sorted list of their interests."""
    return profiles.users_with_interests(
        *read_tables(spark, data_dir, USERS, USER_INTERESTS)
    )


def export_wide_events(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Export events joined with campaign and user attributes, partitioned by date, overwriting the last export.

    ``<destination>/wide_events`` contains only the current rows, so any Parquet reader can read it directly.
    """
    wide_events = profiles.wide_events(
        *read_tables(spark, data_dir, AD_EVENTS, CAMPAIGNS, USERS)
    )
    store = Store(spark, destination)
    store.export(WIDE_EVENTS, wide_events, partition_by="event_date")
    return cast_decimals_to_double(store.read(WIDE_EVENTS))


def user_engagement_documents(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Export one nested JSON document per user, then read the documents back and return a flattened view."""
    documents = profiles.build_engagement_documents(
        *read_tables(spark, data_dir, USERS, USER_INTERESTS, AD_EVENTS)
    )
    store = Store(spark, destination)
    store.export(ENGAGEMENT_DOCUMENTS, documents, file_format="json")
    return store.read(ENGAGEMENT_DOCUMENTS).select(
        *USERS.columns,
        F.size("interests").cast("long").alias("interest_count"),
        "totals.*",
        F.array_join("latest_clicks.event_id", ",").alias("latest_clicks"),
    )


def export_to_database(
    spark: SparkSession,
    data_dir: str,
    url: str,
    properties: dict | None = None,
    connections: int = 8,
    foreign_keys: bool = True,
    names: dict | None = None,
) -> None:
    """Copy the four tables into a SQL database, parent tables first. Existing rows are skipped.

    See ``import_from_database`` for the format of ``names``.
    """
    database = Database(spark, url, properties, connections, names)
    database.create_tables(foreign_keys)
    for table, df in zip(STORED_TABLES, read_tables(spark, data_dir, *STORED_TABLES)):
        database.insert_missing(table, df)


def import_from_database(
    spark: SparkSession,
    url: str,
    destination: str,
    properties: dict | None = None,
    connections: int = 8,
    names: dict | None = None,
) -> DataFrame:
    """Import the four SQL tables into a data directory, overwriting any earlier import, and return the row counts.

    ``names`` maps a table, a column of one table, or a column of any table to its name in the database::

        {"ad_events": "Impressions", "ad_events.event_ts": "ShownAt", "user_id": "UserID"}

    If a table or column is missing from the database, nothing is written.
    """
    database = Database(spark, url, properties, connections, names)
    store = Store(spark, destination)
    source_dfs = {table: database.read(table) for table in STORED_TABLES}
    source_dfs[USERS] = source_dfs[USERS].replace("Non_Binary", "Non-Binary", "gender")
    with store.transaction():
        for table, df in source_dfs.items():
            replace_rows(store, table, df)
        tagged_dfs = (
            tag_rows(store.read(table.name), table, "rows_imported")
            for table in STORED_TABLES
        )
        return store.replace(
            IMPORT_COUNTS,
            count_rows_by_tag(STORED_TABLES, ["rows_imported"], *tagged_dfs),
        )


def open_trial_database(
    url: str | None, spark: SparkSession
) -> AbstractContextManager[str]:
    """Provide a JDBC URL: ``url``, falling back to ``spark.clickloom.jdbc.url``, then to a new embedded database."""
    url = url or spark.conf.get(JDBC_URL_CONF, None)
    return (
        nullcontext(url)
        if url
        else embedded_database(spark, f"trial_{uuid.uuid4().hex}")
    )


def jdbc_roundtrip(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    properties: dict | None = None,
    connections: int = 8,
) -> DataFrame:
    """Write the tables to a database, read them back and drop them, to test that the round trip is lossless.

    Returns the events as read back, enriched with columns from the other three tables. Only tables that
    this run created are dropped. Without ``url`` or ``spark.clickloom.jdbc.url``, an embedded database
    is used. Foreign keys are not declared because stored events may reference unknown IDs.
    """
    with open_trial_database(url, spark) as url:
        database = Database(spark, url, properties, connections)
        created_tables = database.create_tables(foreign_keys=False)
        try:
            export_to_database(spark, data_dir, url, properties, connections)
            campaigns, users, interests, events = (
                materialize(database.read(table)) for table in STORED_TABLES
            )
        finally:
            database.drop_tables(created_tables)
    interest_counts = interests.groupBy("user_id").agg(
        F.count("*").alias("interest_count")
    )
    joined = (
        events.join(campaigns, "campaign_id", "left")
        .join(
            materialize(users.join(interest_counts, "user_id", "full")),
            "user_id",
            "left",
        )
        .withColumn("interest_count", coalesce_zero("interest_count"))
    )
    lookup_columns = [
        "advertiser_name",
        "campaign_start_date",
        "user_location",
        "interest_count",
    ]
    return cast_decimals_to_double(joined.select(*AD_EVENTS.columns, *lookup_columns))
