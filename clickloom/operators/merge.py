"""Merge incoming row versions with stored rows. Among feed rows, a higher ``row_id`` is more recent."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.bloom import apply_bloom_filter, split_by_bloom_filter
from clickloom.operators.relational import first_per_key
from clickloom.operators.sequences import Sequences, lead, previous, row_number
from clickloom.schema import Table


def get_latest_versions(df: DataFrame, table: Table) -> DataFrame:
    return first_per_key(df, table.key, F.desc("row_id"))


def get_earliest_versions(df: DataFrame, table: Table) -> DataFrame:
    return first_per_key(df, table.key, "row_id")


def detect_changes(stored: DataFrame, incoming: DataFrame, table: Table) -> DataFrame:
    """Return the rows of ``incoming`` that are new or differ from the stored row. Expects one row per key.

    ``outcome`` is ``inserted`` or ``updated``, and ``previous`` is the row that an update replaces.
    """
    key = list(table.key)
    row = F.struct(*table.columns)
    # Prefilter so that the join does not shuffle every stored row for a small incoming batch.
    candidates = apply_bloom_filter(stored, incoming, key).select(
        *key, row.alias("previous")
    )
    outcome = F.when(F.col("previous").isNull(), "inserted").otherwise("updated")
    changes = incoming.join(candidates, key, "left").where(
        ~row.eqNullSafe(F.col("previous"))
    )
    return changes.select(*table.columns, outcome.alias("outcome"), "previous")


def overlay(
    stored: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    gather_by: str | None = None,
) -> DataFrame:
    """Upsert ``changes`` into ``stored`` by ``key``.

    Stored rows ruled out by the Bloom filter are not shuffled. ``gather_by`` rebalances the remaining
    rows and the changes for a write that is partitioned by that column.
    """
    candidates, unaffected = split_by_bloom_filter(stored, changes, key)
    unmatched = candidates.join(changes, list(key), "left_anti")
    upserted = unmatched.unionByName(changes, allowMissingColumns=True).select(
        *stored.columns
    )
    return unaffected.unionByName(
        upserted.hint("rebalance", gather_by) if gather_by else upserted
    )


def with_merge_outcome(
    merged: DataFrame, changes: DataFrame, table: Table
) -> DataFrame:
    """Add each row's merge ``outcome`` to a merged table. Rows ruled out by the Bloom filter are not shuffled."""
    candidates, unaffected = split_by_bloom_filter(merged, changes, table.key)
    joined = candidates.join(
        changes.select(*table.key, "outcome"), list(table.key), "left"
    )
    labeled = joined.unionByName(unaffected, allowMissingColumns=True)
    return labeled.select(
        *table.columns, F.coalesce("outcome", F.lit("unchanged")).alias("outcome")
    )


def build_version_history(
    stored: DataFrame, incoming: DataFrame, table: Table
) -> DataFrame:
    """Build an SCD Type 2 history in which each version is valid from its ``received_at`` until the next change.

    The stored row is the first version and has a null ``valid_from``. Consecutive duplicates are dropped.
    """
    attributes = [name for name in table.columns if name not in table.key]
    combined = stored.select(*table.columns).unionByName(
        incoming, allowMissingColumns=True
    )
    versions = (
        Sequences.of(combined, table.key, ["row_id"])
        .with_columns(before=previous(F.struct(*attributes)))
        .where(~F.struct(*attributes).eqNullSafe(F.col("before")))
        .with_columns(version_no=row_number(), valid_to=lead("received_at"))
    )
    return versions.rows.select(
        *table.key,
        F.col("version_no").cast("int"),
        F.col("received_at").alias("valid_from"),
        "valid_to",
        *attributes
    )


def extend_version_history(
    history: DataFrame, stored: DataFrame, incoming: DataFrame, table: Table
) -> DataFrame:
    """Extend ``history`` with new versions from ``incoming``. Only keys without history are seeded from ``stored``."""
    key = list(table.key)
    is_current = F.col("valid_to").isNull()
    current_versions = history.where(is_current)
    base_rows = overlay(stored.select(*table.columns), current_versions, key)
    current_metadata = current_versions.select(
        *key,
        F.col("version_no").alias("open_no"),
        F.col("valid_from").alias("open_from")
    )
    new_versions = (
        build_version_history(base_rows, incoming, table)
        .join(current_metadata, key, "left")
        .withColumns(
            {
                "version_no": F.col("version_no")
                + F.coalesce(F.col("open_no") - 1, F.lit(0)),
                "valid_from": F.coalesce("valid_from", "open_from"),
            }
        )
    )
    return history.where(~is_current).union(new_versions.select(*history.columns))
