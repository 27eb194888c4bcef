"""Incrementally maintain daily metrics per campaign, with the same result as a full rebuild."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.measures import (
    TOTAL_COLUMNS,
    cast_decimals_to_double,
    sum_columns,
)
from clickloom.functions.times import event_date
from clickloom.operators import merge
from clickloom.operators.bloom import apply_bloom_filter
from clickloom.operators.normalize import EVENT_FEED, parse_valid_rows
from clickloom.operators.relational import create_local_dataframe
from clickloom.operators.reports import totals_by_campaign
from clickloom.schema import AD_EVENTS, RAW_AD_EVENTS
from clickloom.sources.partitions import add_totals, collect_partition_values
from clickloom.sources.scratch import materialize, temporary_tables
from clickloom.sources.store import Store, parse_partition_value
from clickloom.sources.tables import read_table

DAILY_METRICS = "daily_metrics"
# Feed events that are included in the metrics but are not yet in the event table.
ADDED_EVENTS = "daily_metrics_added_events"
# Per-date fingerprints of the stored events that the metrics were computed from.
COVERAGE = "daily_metrics_coverage"

_KEY_COLUMNS = ["event_date", "campaign_id"]
_METRIC_INPUT_COLUMNS = [
    "event_id",
    "campaign_id",
    "was_clicked",
    "ad_cost",
    "ad_revenue",
]


def refresh_daily_metrics(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Incrementally refresh the daily totals per campaign from stored events and new feed events.

    Dates whose stored events have changed since the last run are recomputed (all dates on the first
    run). New events are then added to their dates' totals. Each event is counted exactly once, even if
    it is redelivered, and whether it is appended to the event table before or after the refresh.
    """
    store = Store(spark, destination)
    events = read_table(spark, data_dir, AD_EVENTS)
    events = events.select(
        *_METRIC_INPUT_COLUMNS,
        "event_date" if "event_date" in events.columns else event_date(),
    )
    valid_rows = parse_valid_rows(
        read_table(spark, data_dir, RAW_AD_EVENTS), EVENT_FEED
    )
    with temporary_tables(spark), store.transaction():
        store.create(ADDED_EVENTS, events.schema, "event_date")
        store.create(
            DAILY_METRICS,
            _aggregate_daily_metrics(events, added=False).schema,
            "event_date",
        )
        _refresh_changed_partitions(
            store,
            events,
            materialize(_get_partition_fingerprints(Store(spark, data_dir), events)),
        )

        incoming = materialize(
            merge.get_earliest_versions(valid_rows, AD_EVENTS).select(
                *_METRIC_INPUT_COLUMNS, event_date()
            )
        )
        already_counted = apply_bloom_filter(
            events.union(store.read(ADDED_EVENTS)), incoming, AD_EVENTS.key
        )
        new_events = materialize(
            incoming.join(already_counted, "event_id", "left_anti")
        )
        add_totals(
            store,
            DAILY_METRICS,
            _aggregate_daily_metrics(new_events, added=True),
            _KEY_COLUMNS,
            "event_date",
        )
        store.append(ADDED_EVENTS, new_events)
    return cast_decimals_to_double(store.read(DAILY_METRICS))


def _aggregate_daily_metrics(events: DataFrame, added: bool) -> DataFrame:
    totals = totals_by_campaign(events, "event_date")
    return totals.select(
        *_KEY_COLUMNS,
        *TOTAL_COLUMNS,
        (F.col("total_impressions") * int(added)).alias("added_impressions"),
    )


def _get_partition_fingerprints(source: Store, events: DataFrame) -> DataFrame:
    """Fingerprint each date for change detection: its partition directories if a job published it, else a checksum."""
    if (
        AD_EVENTS.name in source
        and source.partition_column(AD_EVENTS.name) == "event_date"
    ):
        partitions = [
            (parse_partition_value(folder), folder)
            for folder in source.folders(AD_EVENTS.name)
        ]
        return create_local_dataframe(
            source.spark, partitions, "event_date date, state string"
        )
    checksum = F.concat_ws(
        ":", F.count("*"), F.bit_xor(F.xxhash64(*_METRIC_INPUT_COLUMNS))
    )
    return events.groupBy("event_date").agg(checksum.alias("state"))


def _refresh_changed_partitions(
    store: Store, events: DataFrame, fingerprints: DataFrame
) -> None:
    store.create(COVERAGE, fingerprints.schema)
    mismatches = (
        fingerprints.union(store.read(COVERAGE))
        .groupBy(*fingerprints.columns)
        .count()
        .where("count = 1")
    )
    if not (changed_dates := collect_partition_values(mismatches, "event_date")):
        return
    # A feed event that has since been stored is always in a changed partition, but its date may have changed.
    added_events = store.read(ADDED_EVENTS)
    candidates = apply_bloom_filter(
        events.where(F.col("event_date").isin(changed_dates)),
        added_events,
        AD_EVENTS.key,
    )
    newly_stored = materialize(added_events.join(candidates, "event_id", "left_semi"))
    dates = list(
        {*changed_dates, *collect_partition_values(newly_stored, "event_date")}
    )

    feed_only_events = store.read(ADDED_EVENTS, dates).join(
        newly_stored, "event_id", "left_anti"
    )
    store.replace_partitions(ADDED_EVENTS, feed_only_events, dates)
    stored_event_metrics = _aggregate_daily_metrics(
        events.where(F.col("event_date").isin(dates)), added=False
    )
    metrics = stored_event_metrics.union(
        _aggregate_daily_metrics(store.read(ADDED_EVENTS, dates), added=True)
    )
    store.replace_partitions(
        DAILY_METRICS,
        metrics.groupBy(*_KEY_COLUMNS).agg(
            *sum_columns(*TOTAL_COLUMNS, "added_impressions")
        ),
        dates,
    )
    store.replace(COVERAGE, fingerprints)
