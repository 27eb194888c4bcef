"""Read-only data quality checks. Each check returns its results as a DataFrame."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.measures import cast_decimals_to_double
from clickloom.functions.parsing import parse_gender
from clickloom.operators import quality
from clickloom.operators.merge import get_latest_versions
from clickloom.operators.normalize import (
    CAMPAIGN_FEED,
    EVENT_FEED,
    FEEDS,
    USER_FEED,
    Feed,
    explode_feed_interests,
    parse_valid_rows,
    parse_csv_records,
)
from clickloom.operators.relational import union_all
from clickloom.schema import (
    AD_EVENTS,
    CAMPAIGNS,
    CSV_LINES,
    RAW_AD_EVENTS,
    RAW_USERS,
    STORED_TABLES,
    USER_INTERESTS,
)
from clickloom.session import run_concurrently
from clickloom.sources.deliveries import (
    CSV_FILES,
    CsvFile,
    archived_records,
    find_files,
    open_records,
)
from clickloom.sources.scratch import materialize
from clickloom.sources.tables import read_table, read_tables


def check_malformed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unparseable lines and fields in ``csv_lines``, the archive of delivered lines."""
    lines = read_table(spark, data_dir, CSV_LINES)
    records = run_concurrently(
        spark, *(partial(archived_records, lines, csv_file) for csv_file in CSV_FILES)
    )
    return union_all(map(_find_parse_errors, records, CSV_FILES)).withColumnRenamed(
        "source_file", "file_name"
    )


def check_deliveries(
    spark: SparkSession, source: str, multiline: bool = False
) -> DataFrame:
    """Report unparseable lines and fields in a directory of deliveries."""
    files = find_files(spark, source)

    def check_csv_file(csv_file: CsvFile) -> DataFrame:
        with open_records(spark, files, csv_file, multiline) as records:
            return materialize(_find_parse_errors(records, csv_file))

    return union_all(
        run_concurrently(
            spark, *(partial(check_csv_file, csv_file) for csv_file in CSV_FILES)
        )
    )


def check_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every feed field that is missing, malformed, too long or not a known gender."""
    return union_all(
        _with_labels(
            quality.find_field_faults(read_table(spark, data_dir, feed.raw), feed),
            feed=feed.raw.name,
        )
        for feed in FEEDS
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feed fields that are missing a required value."""
    return _find_fields_with_fault(spark, data_dir, "missing")


def check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feed fields that exceed their column's maximum length."""
    return _find_fields_with_fault(spark, data_dir, "too_long")


def check_gender_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the user feed's rows for each unrecognized gender value."""
    by_gender = read_table(spark, data_dir, RAW_USERS).groupBy("gender")
    gender_counts = by_gender.agg(
        F.count("*").alias("feed_rows"), F.min("row_id").alias("first_row_id")
    )
    return gender_counts.where(
        F.col("gender").isNotNull() & parse_gender(F.col("gender")).isNull()
    )


def check_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored values that violate a schema constraint, e.g. in rows that bypassed the load job."""
    return union_all(
        _with_labels(quality.find_rule_violations(df, table), table_name=table.name)
        for table, df in zip(
            STORED_TABLES, read_tables(spark, data_dir, *STORED_TABLES)
        )
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parseable feed keys that are duplicated or already stored, including keys of invalid rows."""
    incoming_keys = {
        feed.table: read_table(spark, data_dir, feed.raw).select(
            *map(feed.typed_column, feed.table.key)
        )
        for feed in FEEDS
    }
    incoming_keys[USER_INTERESTS] = explode_feed_interests(
        read_table(spark, data_dir, RAW_USERS)
    )
    return union_all(
        _with_labels(
            quality.find_key_conflicts(keys, read_table(spark, data_dir, table), table),
            table_name=table.name,
        )
        for table, keys in incoming_keys.items()
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referenced user and campaign IDs that are missing from both the stored tables and the valid feed rows."""

    def unpivot_ids(df: DataFrame, *columns: str) -> DataFrame:
        return df.unpivot([], list(columns), "column_name", "missing_id")

    parent_ids = union_all(
        unpivot_ids(df, *feed.table.key)
        for feed in (USER_FEED, CAMPAIGN_FEED)
        for df in (
            read_table(spark, data_dir, feed.table),
            _read_valid_rows(spark, data_dir, feed),
        )
    )
    foreign_keys_by_table = {
        USER_INTERESTS.name: unpivot_ids(
            read_table(spark, data_dir, USER_INTERESTS), "user_id"
        ),
        AD_EVENTS.name: unpivot_ids(
            read_table(spark, data_dir, AD_EVENTS), "user_id", "campaign_id"
        ),
        RAW_AD_EVENTS.name: unpivot_ids(
            _read_valid_rows(spark, data_dir, EVENT_FEED), "user_id", "campaign_id"
        ),
    }
    references = (
        union_all(
            _with_labels(df, table_name=name)
            for name, df in foreign_keys_by_table.items()
        )
        .where(F.col("missing_id").isNotNull())
        .groupBy("table_name", "column_name", "missing_id")
        .agg(F.count("*").alias("orphan_rows"))
    )
    return references.join(
        parent_ids.distinct(), ["column_name", "missing_id"], "left_anti"
    ).select(*references.columns)


def check_repeated_campaign_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List denormalized campaign fields in the event feed (dropped on load) that differ from the campaigns table."""
    return quality.find_campaign_mismatches(
        *read_tables(spark, data_dir, RAW_AD_EVENTS, CAMPAIGNS)
    )


def check_event_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored events for inconsistencies that distort the reports."""
    return quality.find_event_inconsistencies(
        *read_tables(spark, data_dir, AD_EVENTS, CAMPAIGNS)
    )


def profile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column of the feeds, to size columns and detect broken exports."""
    return union_all(
        _with_labels(
            quality.profile_columns(read_table(spark, data_dir, feed.raw)),
            feed=feed.raw.name,
        )
        for feed in FEEDS
    )


def reconcile_feed_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per day, what merging the event feed would insert or update in the stored events."""
    incoming = get_latest_versions(
        _read_valid_rows(spark, data_dir, EVENT_FEED), AD_EVENTS
    )
    return cast_decimals_to_double(
        quality.reconcile_daily_events(read_table(spark, data_dir, AD_EVENTS), incoming)
    )


def _read_valid_rows(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return parse_valid_rows(read_table(spark, data_dir, feed.raw), feed)


def _with_labels(df: DataFrame, **labels: str) -> DataFrame:
    return df.select(*(F.lit(value).alias(name) for name, value in labels.items()), "*")


def _find_fields_with_fault(
    spark: SparkSession, data_dir: str, fault: str
) -> DataFrame:
    return (
        check_column_rules(spark, data_dir).where(F.col("fault") == fault).drop("fault")
    )


def _find_parse_errors(records: DataFrame, csv_file: CsvFile) -> DataFrame:
    """Return field count errors and malformed fields, using the source CSV's header names."""
    lineage_columns = ["delivery_id", "source_file", "line_no"]
    parsed = parse_csv_records(records, csv_file.table, lineage_columns)
    faults = parsed.select(
        *lineage_columns, F.explode("faults").alias("column_name", "fault")
    )
    parse_errors = faults.where(F.col("fault").isin("field_count", "malformed"))
    return parse_errors.replace(csv_file.headers, subset=["column_name"])
