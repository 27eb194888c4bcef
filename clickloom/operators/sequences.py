"""Ordered window functions that stay parallel under key skew.

A window shuffles all rows of a key to one task. This module samples the rows to detect skewed keys
and choose boundaries that split each of them into consecutive slices. The window then runs per
slice and is combined with partial aggregates from the other slices. Other keys are not split and
cost one shuffle, as in a plain window. Sampling affects only the partitioning, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from clickloom.functions.measures import coalesce_zero
from clickloom.operators.relational import pushdown_barrier
from clickloom.sources.scratch import materialize

# Slices are hash-partitioned, so an average partition should hold several to keep the load balanced.
_SLICES_PER_PARTITION = 8
# Spark config key for the minimum target slice size, in rows.
MIN_SLICE_ROWS_CONF = "spark.clickloom.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 25_000
_SAMPLES_PER_SLICE = 20
_SLICE_COLUMN = "_slice"

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def get_rows_per_slice(spark: SparkSession, total_rows: int) -> int:
    """Return the target number of rows of one key for a single task to process."""
    conf = spark.conf
    num_slices = _SLICES_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions"))
    return max(
        total_rows // num_slices,
        int(conf.get(MIN_SLICE_ROWS_CONF, str(_DEFAULT_MIN_SLICE_ROWS))),
        1,
    )


@dataclass(frozen=True)
class Scan:
    """A window function that can be evaluated slice by slice.

    ``over_rows`` computes the result within a slice, and ``summary`` reduces the slice to a partial aggregate.
    ``over_slices`` derives each slice's carry from the other slices' aggregates, and ``combine`` merges it in.
    """

    value: Column | str
    over_rows: Callable[[Column | str, WindowSpec], Column]
    summary: Callable[[Column | str, Column], Column]
    over_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> Scan:
    """Return a scan for the sum up to and including the current row. Nulls count as 0."""
    return Scan(value, _cumulative_sum, _slice_sum, _sum_preceding, _add_carry)


def running_max(value: Column | str) -> Scan:
    """Return a scan for the maximum up to and including the current row, null until the first non-null value."""
    return Scan(
        value,
        lambda own, window: F.max(own).over(window.rowsBetween(*_CUMULATIVE_FRAME)),
        lambda own, _: F.max(own),
        lambda summary, window: F.max(summary).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        F.greatest,
    )


def remaining_sum(value: Column | str) -> Scan:
    """Return a scan for the sum of all following rows, 0 for the last row. Intended for integers and decimals."""
    return Scan(value, _sum_following, _slice_sum, _sum_following, _add_carry)


def row_number() -> Scan:
    """Return a scan for the 1-based row number. Unlike Spark's, it does not overflow at the 32-bit limit."""
    return running_sum(F.lit(1))


def previous(value: Column | str) -> Scan:
    """Return a scan for the last non-null value before the current row."""
    return Scan(value, _last_preceding, _last_not_null, _last_preceding, F.coalesce)


def lead(value: Column | str) -> Scan:
    """Return a scan for the next row's value. ``value`` may be null only in the first row of a key."""
    return Scan(value, _next_value, F.min_by, _next_value, F.coalesce)


@dataclass(frozen=True)
class Sequences:
    """Rows partitioned by ``keys`` in ascending ``order``, nulls first. Ties must not affect the result.

    ``rows`` is the current result. Select the columns you need, as it may also contain a helper column.
    """

    rows: DataFrame
    keys: list[str]
    order: list[str]
    shuffled: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> Sequences:
        """Build sequences from ``df``, slicing skewed keys. Sampling is eager, so ``df`` should be cheap to scan."""
        keys, order_by = list(keys), list(order_by)
        total_rows, max_key_rows = _estimate_row_counts(df, keys)
        rows_per_slice = get_rows_per_slice(df.sparkSession, total_rows)
        if max_key_rows > rows_per_slice:
            df = _slice_skewed_keys(df, keys, order_by, total_rows, rows_per_slice)
        return cls(df, keys, order_by)

    def where(self, condition: Column) -> Sequences:
        return replace(self, rows=self.rows.where(condition))

    def join(self, lookup_df: DataFrame) -> Sequences:
        """Inner join a lookup table with one row per key, dropping unmatched keys."""
        return replace(self, rows=self.rows.join(lookup_df, self.keys))

    def with_columns(self, **scans: Scan) -> Sequences:
        """Add a column per scan. With sliced keys each call costs an extra pass, so batch scans into one call."""
        if _SLICE_COLUMN not in self.rows.columns:
            key_window = Window.partitionBy(*self.keys).orderBy(*self.order)
            columns = {
                name: scan.over_rows(scan.value, key_window)
                for name, scan in scans.items()
            }
            return replace(self, rows=self.rows.withColumns(columns))

        slice_key = [*self.keys, _SLICE_COLUMN]
        slice_window = Window.partitionBy(*slice_key).orderBy(*self.order)
        columns = {
            name: scan.combine(
                scan.over_rows(scan.value, slice_window), F.col("_carried")[name]
            )
            for name, scan in scans.items()
        }
        # Small enough to broadcast: one row per slice, so at most two per boundary.
        carry_df = F.broadcast(materialize(self._carried(scans)))
        # Repartition explicitly, or the window could reuse an upstream partitioning by key alone.
        df = self.rows if self.shuffled else self.rows.repartition(*slice_key)
        df = df.join(carry_df, slice_key, "left").withColumns(columns).drop("_carried")
        return replace(self, rows=df, shuffled=True)

    def _carried(self, scans: dict[str, Scan]) -> DataFrame:
        """Compute each slice's carry for each scan: the contribution from the other slices of the same key."""
        position = F.struct(*self.order)
        window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        summaries = self.rows.where(F.col(_SLICE_COLUMN).isNotNull()).groupBy(
            *self.keys, _SLICE_COLUMN
        )
        summaries = summaries.agg(
            *(
                scan.summary(scan.value, position).alias(name)
                for name, scan in scans.items()
            )
        )
        carry = F.struct(
            *(
                scan.over_slices(F.col(name), window).alias(name)
                for name, scan in scans.items()
            )
        )
        return summaries.select(*self.keys, _SLICE_COLUMN, carry.alias("_carried"))


def _cumulative_sum(value: Column | str, window: WindowSpec) -> Column:
    return coalesce_zero(F.sum(value).over(window.rowsBetween(*_CUMULATIVE_FRAME)))


def _sum_preceding(value: Column | str, window: WindowSpec) -> Column:
    return F.sum(value).over(window.rowsBetween(*_PRECEDING_FRAME))


def _sum_following(value: Column | str, window: WindowSpec) -> Column:
    """Subtract the cumulative sum from the total, since Spark recomputes an unbounded-following frame for every row."""
    return coalesce_zero(
        F.sum(value).over(window.rowsBetween(*_UNBOUNDED_FRAME))
    ) - _cumulative_sum(value, window)


def _last_preceding(value: Column | str, window: WindowSpec) -> Column:
    return F.last(value, ignorenulls=True).over(window.rowsBetween(*_PRECEDING_FRAME))


def _next_value(value: Column | str, window: WindowSpec) -> Column:
    return F.lead(value).over(window)


def _slice_sum(value: Column | str, position: Column) -> Column:
    return F.sum(value)


def _last_not_null(value: Column | str, position: Column) -> Column:
    return F.max_by(value, F.when(F.isnotnull(value), position))


def _add_carry(own: Column, carried: Column) -> Column:
    return own + coalesce_zero(carried)


def _estimate_row_counts(df: DataFrame, keys: list[str]) -> tuple[int, int]:
    """Estimate the total row count and the largest key's row count from a sample. Reads only the key columns."""
    fraction = min(
        _SAMPLES_PER_SLICE / get_rows_per_slice(df.sparkSession, total_rows=0), 1.0
    )
    sample_counts = (
        df.select(*keys).sample(fraction=fraction, seed=0).groupBy(*keys).count()
    )
    total_count, max_count = sample_counts.agg(
        coalesce_zero(F.sum("count")), coalesce_zero(F.max("count"))
    ).first()
    return int(total_count / fraction), int(max_count / fraction)


def _slice_skewed_keys(
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
    total_rows: int,
    rows_per_slice: int,
) -> DataFrame:
    """Add a slice index for skewed keys, null for other keys. Return ``df`` unchanged if no key is skewed."""
    position = F.struct(*order_by)
    samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
    sample = df.select(*keys, position.alias("_cut")).sample(
        fraction=samples_per_slice / rows_per_slice, seed=0
    )
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("_cut"))
    # Cap at twice the expected count. This is constant per shuffle partition, which bounds the broadcast sizes.
    max_boundaries = 2 * total_rows // rows_per_slice
    boundaries = (
        sample.withColumn("_place", rank)
        .where(F.col("_place") % samples_per_slice == 0)
        .limit(max_boundaries)
    )
    key_boundaries = materialize(
        boundaries.groupBy(*keys).agg(
            F.sort_array(F.collect_list("_cut")).alias("_cuts")
        )
    )
    if key_boundaries.isEmpty():
        return df

    # Binary search for the slice index: the number of boundaries at or before the row.
    sliced = df.join(F.broadcast(key_boundaries), keys, "left").withColumn(
        _SLICE_COLUMN, F.when(F.col("_cuts").isNotNull(), 0)
    )
    for power in reversed(range(max_boundaries.bit_length())):
        candidate = F.col(_SLICE_COLUMN) + 2**power
        reached_boundary = F.get("_cuts", candidate - 1) <= position
        sliced = sliced.withColumn(
            _SLICE_COLUMN,
            F.when(reached_boundary, candidate).otherwise(F.col(_SLICE_COLUMN)),
        )
    return sliced.select(
        *df.columns, pushdown_barrier(**{_SLICE_COLUMN: F.col(_SLICE_COLUMN)})
    )
