"""Read-only data quality checks for feeds and stored tables."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.measures import coalesce_zero
from clickloom.functions.parsing import parse_interests
from clickloom.functions.text import concat_key
from clickloom.operators.normalize import (
    EVENT_FEED,
    USER_FEED,
    Feed,
    too_long,
    parse_rows,
)
from clickloom.schema import (
    AD_EVENTS,
    GENDERS,
    OPTIONAL_COLUMNS,
    TEXT,
    TEXT_LIMITS,
    Table,
)


def find_field_faults(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per invalid field in a feed. An interest list is ``too_long`` if any of its items is."""
    faults = parse_rows(raw_df, feed).select(
        "row_id", F.explode("faults").alias("column_name", "fault")
    )
    if feed is not USER_FEED:
        return faults
    too_long_rows = raw_df.where(
        F.exists(
            parse_interests(F.col("interests")), lambda item: too_long(item, "interest")
        )
    )
    return faults.union(
        too_long_rows.select("row_id", F.lit("interests"), F.lit("too_long"))
    )


def find_rule_violations(df: DataFrame, table: Table) -> DataFrame:
    """Validate a typed table in one pass, returning a row per missing value, overlong string or invalid gender."""
    checks = {
        (name, "missing"): F.col(name).isNull()
        for name in table.columns
        if name not in OPTIONAL_COLUMNS
    }
    checks |= {
        (name, "too_long"): too_long(F.col(name), name)
        for name in table.columns
        if name in TEXT_LIMITS
    }
    if "gender" in table.columns:
        checks["gender", "bad_gender"] = ~F.col("gender").isin(*GENDERS)
    violations = (
        F.when(
            condition,
            F.struct(F.lit(name).alias("column_name"), F.lit(fault).alias("fault")),
        )
        for (name, fault), condition in checks.items()
    )
    invalid = df.where(reduce(operator.or_, checks.values()))
    return invalid.select(
        concat_key(table.key).alias("row_key"), F.inline(F.array(*violations))
    ).dropna(subset="fault")


def find_key_conflicts(
    incoming: DataFrame, stored: DataFrame, table: Table
) -> DataFrame:
    """Return the ``incoming`` keys that are duplicated or already in ``stored``, with each side's row count."""
    key = list(table.key)
    feed_counts = (
        incoming.dropna(subset=key).groupBy(key).agg(F.count("*").alias("feed_rows"))
    )
    return (
        feed_counts.join(stored.withColumn("is_stored", F.lit(True)), key, "left")
        .groupBy(*key, "feed_rows")
        .agg(F.count("is_stored").alias("stored_rows"))
        .where(F.col("feed_rows") + F.col("stored_rows") > 1)
        .select(concat_key(table.key).alias("row_key"), "feed_rows", "stored_rows")
    )


def find_campaign_mismatches(raw_events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Find advertiser names and slot sizes in the event feed that differ from the stored campaign's."""
    shared_columns = ["advertiser_name", "ad_slot_size"]
    feed_values = (
        raw_events.select(
            "row_id", EVENT_FEED.typed_column("campaign_id"), *shared_columns
        )
        .unpivot(["row_id", "campaign_id"], shared_columns, "column_name", "feed_value")
        .groupBy("campaign_id", "column_name", "feed_value")
        .agg(F.count("*").alias("feed_rows"), F.min("row_id").alias("first_row_id"))
    )
    stored_values = campaigns.unpivot(
        "campaign_id", shared_columns, "column_name", "stored_value"
    )
    return (
        feed_values.join(stored_values, ["campaign_id", "column_name"])
        .where(F.col("feed_value") != F.col("stored_value"))
        .select(
            "campaign_id",
            "column_name",
            "feed_value",
            "stored_value",
            "feed_rows",
            "first_row_id",
        )
    )


def find_event_inconsistencies(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return one row per event and failed cross-field check, covering issues that the schema rules miss."""
    clicked = F.col("was_clicked")
    click_ts = F.col("click_ts")
    day = F.col("event_ts").cast("date")
    checks = {
        "click_without_time": clicked & click_ts.isNull(),
        "time_without_click": ~clicked & click_ts.isNotNull(),
        "click_before_impression": click_ts < F.col("event_ts"),
        "revenue_without_click": ~clicked & (F.col("ad_revenue") != 0),
        "cost_above_bid": F.col("ad_cost") > F.col("bid_amount"),
        "negative_amount": F.least("bid_amount", "ad_cost", "ad_revenue") < 0,
        "outside_campaign_dates": (day < F.col("campaign_start_date"))
        | (day > F.col("campaign_end_date")),
    }
    issues = F.array(*(F.when(condition, name) for name, condition in checks.items()))
    joined = events.join(campaigns, "campaign_id", "left")
    return joined.select("event_id", F.explode(issues).alias("issue")).where(
        F.col("issue").isNotNull()
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each string column: null, empty and distinct counts, maximum length and most frequent value."""
    string_columns = [field.name for field in df.schema if field.dataType == TEXT]
    frequencies = (
        df.unpivot([], string_columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add a zero-count null row per column so that every column appears even if the table is empty.
    placeholder_rows = df.sparkSession.range(1).select(
        F.explode(F.lit(string_columns)), F.lit(None), F.lit(0)
    )
    value, count = F.col("value"), F.col("count")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-count).alias("rarity"), value))
    )
    return (
        frequencies.union(placeholder_rows)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("total_rows"),
            F.sum(F.when(value.isNull(), count)).alias("null_rows"),
            coalesce_zero(F.sum(F.when(value == "", count))).alias("empty_rows"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            coalesce_zero(-most_frequent["rarity"]).alias("top_rows"),
        )
    )


def reconcile_daily_events(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return daily counts of stored-only, feed-only, identical and changed events, and the change in cost."""
    payload = F.struct(*(name for name in AD_EVENTS.columns if name != "event_id"))
    joined = stored.select("event_id", payload.alias("old")).join(
        incoming.select("event_id", payload.alias("new")), "event_id", "full"
    )
    old, new = F.col("old"), F.col("new")
    return joined.groupBy(
        F.coalesce(old, new)["event_ts"].cast("date").alias("event_date")
    ).agg(
        F.count_if(new.isNull()).alias("only_stored"),
        F.count_if(old.isNull()).alias("only_feed"),
        F.count_if(old == new).alias("identical"),
        F.count_if(old != new).alias("different"),
        coalesce_zero(F.sum(new["ad_cost"] - coalesce_zero(old["ad_cost"]))).alias(
            "cost_change"
        ),
    )
