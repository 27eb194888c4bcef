"""Maintain the stored tables with append, upsert and delete jobs.

Each job reads the tables in its destination, falling back to the data directory on the first run
without modifying it. Jobs are atomic and idempotent: all tables are committed together, so neither
a failed run nor reprocessing the same input changes anything. Rejected feed rows are quarantined in
``rejected_<table>`` without duplicates.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.measures import cast_decimals_to_double
from clickloom.functions.text import concat_key
from clickloom.functions.times import event_date
from clickloom.operators import admission, merge, profiles
from clickloom.operators.admission import (
    ForeignKeyConstraint,
    PrimaryKey,
    filter_accepted,
    enforce_constraints,
    flag_invalid,
)
from clickloom.operators.bloom import apply_bloom_filter
from clickloom.operators.normalize import (
    CAMPAIGN_FEED,
    EVENT_FEED,
    USER_FEED,
    Feed,
    explode_interests,
)
from clickloom.operators.relational import count_rows_by_tag, tag_rows, union_all
from clickloom.schema import (
    AD_EVENTS,
    CAMPAIGNS,
    DELETE_REQUESTS,
    STORED_TABLES,
    USER_INTERESTS,
    USERS,
    Table,
)
from clickloom.session import run_concurrently
from clickloom.sources.partitions import is_clustered_by, collect_partition_values
from clickloom.sources.scratch import materialize, temporary_tables
from clickloom.sources.store import Store
from clickloom.sources.tables import (
    append_rows,
    copy_missing,
    read_current,
    read_table,
    replace_rows,
)

APPEND_COUNTS = "append_counts"
DELETE_COUNTS = "delete_counts"


def table_append(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    parents: bool = True,
    events: bool = True,
) -> DataFrame:
    """Append the first valid feed row for each new key and return row counts. Existing rows are unchanged.

    Events must reference an existing user and campaign. Interests are appended only for new users.
    ``parents`` enables the campaign and user feeds, and ``events`` enables the event feed.
    """
    store = Store(spark, destination)
    feeds = [CAMPAIGN_FEED, USER_FEED] * parents + [EVENT_FEED] * events

    def append_new_rows(table: Table) -> DataFrame:
        is_interests = table is USER_INTERESTS
        foreign_keys = [
            ForeignKeyConstraint(parent.key, store.read(parent.name))
            for parent in table.parents
            if not is_interests
        ]
        primary_key = PrimaryKey(
            table.key,
            before_dfs[table],
            keep_lowest="item_no" if is_interests else "row_id",
        )
        checked_df = enforce_constraints(
            incoming_dfs[table], primary_key, *foreign_keys
        )
        write_tasks = partial(_quarantine, store, table, checked_df), partial(
            append_rows, store, table, filter_accepted(checked_df)
        )
        run_concurrently(spark, *write_tasks)
        return filter_accepted(checked_df)

    with temporary_tables(spark), store.transaction():
        validation_tasks = (
            partial(_read_validated_feed, store, data_dir, feed) for feed in feeds
        )
        validated_dfs = run_concurrently(
            spark,
            *validation_tasks,
            partial(copy_missing, store, data_dir, *STORED_TABLES),
        )
        incoming_dfs = {feed.table: df for feed, df in zip(feeds, validated_dfs)}
        before_dfs = {table: store.read(table.name) for table in STORED_TABLES}
        if parents:
            new_users_df, _ = run_concurrently(
                spark,
                partial(append_new_rows, USERS),
                partial(append_new_rows, CAMPAIGNS),
            )
            incoming_dfs[USER_INTERESTS] = flag_invalid(explode_interests(new_users_df))
        run_concurrently(
            spark,
            *(
                partial(append_new_rows, table)
                for table in incoming_dfs
                if table.parents
            ),
        )

        after_dfs = {table: store.read(table.name) for table in STORED_TABLES}
        dfs_by_tag = {
            "rows_before": before_dfs,
            "rows_offered": incoming_dfs,
            "rows_after": after_dfs,
        }
        tagged_dfs = (
            tag_rows(df, table, tag)
            for tag, dfs in dfs_by_tag.items()
            for table, df in dfs.items()
        )
        appended_count = F.col("rows_after") - F.col("rows_before")
        outcome_cols = appended_count.alias("rows_appended"), (
            F.col("rows_offered") - appended_count
        ).alias("rows_rejected")
        counts_df = count_rows_by_tag(STORED_TABLES, list(dfs_by_tag), *tagged_dfs)
        summary_df = counts_df.select(
            "table_name", "rows_before", *outcome_cols, "rows_after"
        )
        return store.replace(APPEND_COUNTS, summary_df)


def upsert_campaigns(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Upsert the latest valid feed row for each campaign and return the table with each row's merge outcome."""
    store = Store(spark, destination)
    existing_df = read_current(store, data_dir, CAMPAIGNS)
    with temporary_tables(spark), store.transaction():
        changes_df = _record_changes(
            store,
            CAMPAIGNS,
            existing_df,
            _read_validated_feed(store, data_dir, CAMPAIGN_FEED),
        )
        replace_rows(
            store, CAMPAIGNS, merge.overlay(existing_df, changes_df, CAMPAIGNS.key)
        )
    return cast_decimals_to_double(
        merge.with_merge_outcome(store.read(CAMPAIGNS.name), changes_df, CAMPAIGNS)
    )


def upsert_users(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Upsert the latest valid feed row for each user and replace that user's stored interests."""
    store = Store(spark, destination)
    users_df, interests_df = (
        read_current(store, data_dir, table) for table in (USERS, USER_INTERESTS)
    )
    with temporary_tables(spark), store.transaction():
        validated_df = _read_validated_feed(store, data_dir, USER_FEED)
        latest_df = merge.get_latest_versions(filter_accepted(validated_df), USERS)
        updates_df = store.replace(
            "delivered_users", latest_df.select("row_id", *USERS.columns, "interests")
        )
        exploded_interests_df = flag_invalid(explode_interests(updates_df))
        new_interests_df = (
            filter_accepted(exploded_interests_df)
            .select(*USER_INTERESTS.columns)
            .distinct()
        )
        unchanged_interests_df = interests_df.join(updates_df, "user_id", "left_anti")
        run_concurrently(
            spark,
            partial(
                replace_rows,
                store,
                USERS,
                merge.overlay(users_df, updates_df, USERS.key),
            ),
            partial(
                replace_rows,
                store,
                USER_INTERESTS,
                unchanged_interests_df.unionByName(new_interests_df),
            ),
            partial(_quarantine, store, USERS, validated_df),
            partial(_quarantine, store, USER_INTERESTS, exploded_interests_df),
        )
    merged_df = profiles.users_with_interests(
        store.read(USERS.name), store.read(USER_INTERESTS.name)
    )
    return merged_df.join(
        updates_df.select("user_id", "row_id"), "user_id", "left"
    ).select(*merged_df.columns, F.col("row_id").isNotNull().alias("from_feed"))


def upsert_ad_events(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Upsert new events, late-arriving clicks and corrections, rewriting only the affected date partitions."""
    store = Store(spark, destination)
    foreign_keys = [
        ForeignKeyConstraint(parent.key, read_current(store, data_dir, parent))
        for parent in AD_EVENTS.parents
    ]
    existing_df = read_current(store, data_dir, AD_EVENTS)

    def record_event_changes() -> DataFrame:
        return _record_changes(
            store,
            AD_EVENTS,
            existing_df,
            enforce_constraints(
                _read_validated_feed(store, data_dir, EVENT_FEED), *foreign_keys
            ),
        )

    with temporary_tables(spark), store.transaction():
        changes_df, _ = run_concurrently(
            spark,
            record_event_changes,
            partial(copy_missing, store, data_dir, AD_EVENTS),
        )
        # A corrected timestamp can move an event between partitions, so include its old and new dates.
        timestamps_df = changes_df.select(
            F.explode(F.array("event_ts", "previous.event_ts")).alias("event_ts")
        )
        affected_dates = collect_partition_values(
            timestamps_df.select(event_date()).dropna(), "event_date"
        )
        affected_df = store.read(AD_EVENTS.name, affected_dates)
        # Stored events are already partitioned by date. Only small or fragmented files justify a full shuffle.
        cluster_col = (
            "event_date" if is_clustered_by(affected_df, "event_date") else None
        )
        merged_df = merge.overlay(
            affected_df,
            changes_df.select("*", event_date()),
            AD_EVENTS.key,
            cluster_col,
        )
        store.replace_partitions(
            AD_EVENTS.name, merged_df, affected_dates, rebalance=not cluster_col
        )
    return cast_decimals_to_double(
        merge.with_merge_outcome(store.read(AD_EVENTS.name), changes_df, AD_EVENTS)
    )


def cascade_delete(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Delete the requested users and campaigns and all rows referencing them; return the remaining keys.

    For tables already in the destination, only matching partitions are rewritten, and tables with no
    matches are skipped. The number of rows deleted per table is written to ``delete_counts``.
    """
    store = Store(spark, destination)
    requests_df = read_table(spark, data_dir, DELETE_REQUESTS)

    def delete_from_table(table: Table) -> DataFrame:
        existing_df = read_current(store, data_dir, table)
        table_delete_ids = {
            key_col: ids_df
            for key_col, ids_df in delete_ids.items()
            if key_col in table.columns
        }
        matched_df = union_all(
            apply_bloom_filter(existing_df, ids_df, [key_col]).join(
                ids_df, key_col, "left_semi"
            )
            for key_col, ids_df in table_delete_ids.items()
        )
        partition_col = (
            store.partition_column(table.name) if table.name in store else None
        )
        if partition_col:
            if affected_partitions := collect_partition_values(
                matched_df, partition_col
            ):
                store.replace_partitions(
                    table.name,
                    _exclude_deleted(
                        store.read(table.name, affected_partitions), table_delete_ids
                    ),
                    affected_partitions,
                )
        elif table.name not in store or not matched_df.isEmpty():
            replace_rows(store, table, _exclude_deleted(existing_df, table_delete_ids))
        return tag_rows(existing_df, table, "rows_before").union(
            tag_rows(store.read(table.name), table, "rows_after")
        )

    with temporary_tables(spark), store.transaction():
        delete_ids = {
            key_col: materialize(requests_df.select(key_col).dropna().distinct())
            for key_col in ("campaign_id", "user_id")
        }
        tagged_dfs = run_concurrently(
            spark, *(partial(delete_from_table, table) for table in STORED_TABLES)
        )
        counts_df = count_rows_by_tag(
            STORED_TABLES, ["rows_before", "rows_after"], *tagged_dfs
        )
        store.replace(
            DELETE_COUNTS,
            counts_df.withColumn(
                "rows_removed", F.col("rows_before") - F.col("rows_after")
            ),
        )
    return union_all(
        store.read(table.name).select(
            F.lit(table.name).alias("table_name"),
            concat_key(table.key).alias("row_key"),
        )
        for table in STORED_TABLES
    )


def _exclude_deleted(rows: DataFrame, delete_ids: dict[str, DataFrame]) -> DataFrame:
    for key_col, ids_df in delete_ids.items():
        rows = rows.join(ids_df, key_col, "left_anti")
    return rows


def _read_validated_feed(store: Store, data_dir: str, feed: Feed) -> DataFrame:
    extra_cols = ["interests"] if feed is USER_FEED else []
    return materialize(
        admission.validate_feed(
            read_table(store.spark, data_dir, feed.raw), feed, extra_cols
        )
    )


def _quarantine(store: Store, table: Table, rows: DataFrame) -> None:
    """Append rejected rows to the quarantine table, skipping any it already contains."""
    quarantine_name = admission.rejected_table_name(table)
    rejected_df = admission.get_rejected_rows(rows, table)
    if quarantine_name in store:
        existing_df = apply_bloom_filter(
            store.read(quarantine_name), rejected_df, ["row_id"]
        )
        rejected_df = rejected_df.join(existing_df, ["row_id", "content"], "left_anti")
    store.append(quarantine_name, rejected_df)


def _record_changes(
    store: Store, table: Table, existing_df: DataFrame, validated_df: DataFrame
) -> DataFrame:
    """Quarantine rejected rows and write each key's latest valid row to ``changed_<table>`` if new or changed."""
    latest_df = merge.get_latest_versions(filter_accepted(validated_df), table).select(
        *table.columns
    )
    updates_df, _ = run_concurrently(
        store.spark,
        partial(materialize, latest_df),
        partial(_quarantine, store, table, validated_df),
    )
    return store.replace(
        f"changed_{table.name}", merge.detect_changes(existing_df, updates_df, table)
    )
