"""Validate typed rows before loading them into a table. Parquet has no key constraints, so they are enforced here.

Each check sets ``reason`` on violating rows that do not have one yet. Rows with a null ``reason`` at
the end are accepted. The checks shuffle only keys and materialize the violating keys to a table,
which Spark broadcasts when it is small. Otherwise, both sides of the join are plain scans, which
lets adaptive query execution (AQE) split skewed partitions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.operators.bloom import apply_bloom_filter
from clickloom.operators.normalize import Feed, parse_rows
from clickloom.schema import Table
from clickloom.session import run_concurrently
from clickloom.sources.scratch import materialize

REJECTION_REASONS = ("unsound", "duplicate", "orphan")


def filter_accepted(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("reason").isNull())


def filter_rejected(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("reason").isNotNull())


def flag_invalid(typed_rows: DataFrame) -> DataFrame:
    """Flag rows that have ``faults`` as rejected. This is the first validation step."""
    return typed_rows.withColumn(
        "reason", F.when(F.col("faults").isNotNull(), "unsound")
    )


@dataclass(frozen=True)
class PrimaryKey:
    """Rejects rows whose key already exists in ``stored`` or occurs more than once.

    All duplicates are rejected unless ``keep_lowest`` names a column, in which case the row with the
    lowest value in that column is kept for each new key.
    """

    key: Sequence[str]
    stored: DataFrame
    keep_lowest: str | None = None
    reason = "duplicate"

    def offending_keys(self, rows: DataFrame) -> DataFrame:
        key = list(self.key)
        incoming_keys = rows.groupBy(key).agg(
            F.count("*").alias("copies"), F.min(self._precedence()).alias("winner")
        )
        # Prefilter so that the join does not shuffle every stored key for a small incoming batch.
        existing_keys = (
            apply_bloom_filter(self.stored, rows, key)
            .select(*key)
            .distinct()
            .withColumn("taken", F.lit(True))
        )
        return (
            incoming_keys.join(existing_keys, key, "left")
            .where((F.col("copies") > 1) | F.col("taken"))
            .select(
                *key,
                "copies",
                F.when(F.col("taken").isNull(), F.col("winner")).alias("winner"),
            )
        )

    def is_broken(self) -> Column:
        return F.col("copies").isNotNull() & F.coalesce(
            self._precedence() != F.col("winner"), F.lit(True)
        )

    def _precedence(self) -> Column:
        return F.col(self.keep_lowest) if self.keep_lowest else F.lit(None).cast("long")


@dataclass(frozen=True)
class ForeignKeyConstraint:
    """Rejects rows that reference a key missing from ``parents``."""

    key: Sequence[str]
    parents: DataFrame
    reason = "orphan"

    def offending_keys(self, rows: DataFrame) -> DataFrame:
        return find_missing_parent_keys(rows, self.key, self.parents)

    def is_broken(self) -> Column:
        return F.col("orphan_rows").isNotNull()


def enforce_constraints(
    rows: DataFrame,
    *constraints: PrimaryKey | ForeignKeyConstraint,
    identity: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Check the rows accepted so far against all constraints concurrently. The first violation sets ``reason``.

    The ``identity`` columns must uniquely identify a row. Multiple constraints are evaluated on the
    identity and key columns only, so full rows go through one join rather than one per constraint.
    """
    flagged = rows
    checks = (
        partial(
            _materialize_violations, constraint.offending_keys(filter_accepted(rows))
        )
        for constraint in constraints
    )
    for constraint, violations in zip(
        constraints, run_concurrently(rows.sparkSession, *checks)
    ):
        reason = F.coalesce("reason", F.when(constraint.is_broken(), constraint.reason))
        helper_cols = set(violations.columns) - set(constraint.key)
        flagged = (
            flagged.join(violations, list(constraint.key), "left")
            .withColumn("reason", reason)
            .drop(*helper_cols)
        )
    if len(constraints) == 1:
        return flagged
    return rows.drop("reason").join(
        _materialize_violations(filter_rejected(flagged).select(*identity, "reason")),
        list(identity),
        "left",
    )


def find_missing_parent_keys(
    rows: DataFrame, key: Sequence[str], parents: DataFrame
) -> DataFrame:
    """Return the foreign keys in ``rows`` that are missing from ``parents``, each with its ``orphan_rows`` count."""
    key = list(key)
    referenced_keys = (
        rows.dropna(subset=key).groupBy(key).agg(F.count("*").alias("orphan_rows"))
    )
    return referenced_keys.join(parents, key, "left_anti")


def validate_feed(
    raw: DataFrame, feed: Feed, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse a feed's rows and flag the invalid ones, which keep their raw fields as JSON in ``original``."""
    original = F.struct(*feed.raw.columns).alias("original")
    typed_rows = flag_invalid(
        parse_rows(raw, feed, ["row_id", *passthrough_cols, original])
    )
    return typed_rows.withColumn(
        "original", F.when(F.col("reason").isNotNull(), _to_json(F.col("original")))
    )


def get_rejected_rows(rows: DataFrame, table: Table) -> DataFrame:
    """Return rejected feed rows for quarantine. ``content`` is the original row, falling back to the typed one."""
    typed_json = _to_json(F.struct(*table.columns))
    content = (
        F.coalesce("original", typed_json) if "original" in rows.columns else typed_json
    )
    return (
        filter_rejected(rows)
        .select("row_id", "reason", "faults", content.alias("content"))
        .hint("rebalance")
    )


def rejected_table_name(table: Table) -> str:
    return f"rejected_{table.name}"


def _materialize_violations(rows: DataFrame) -> DataFrame:
    """Compact the few rows from many tasks into few files, so Spark's file-based size estimate is accurate."""
    return materialize(rows.hint("rebalance"))


def _to_json(row: Column) -> Column:
    return F.to_json(row, {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
