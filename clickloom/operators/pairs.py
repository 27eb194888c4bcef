"""Skew handling for many-to-many joins whose output, rather than input, is too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.sources.scratch import materialize

_BLOCK_ROWS = 500


def grid_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys``, salting both sides so that a hot key's pairs of blocks are spread across tasks.

    Adaptive query execution (AQE) detects skew by input size, so it misses keys with only a few thousand rows.
    """
    keys, sides = list(keys), {"_left": left, "_right": right}
    counts = (
        df.groupBy(keys).agg(F.ceil(F.count("*") / _BLOCK_ROWS).alias(side))
        for side, df in sides.items()
    )
    block_counts = materialize(next(counts).join(next(counts), keys))
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salt(side: str, other: str) -> DataFrame:
        df = (
            sides[side]
            .join(block_counts, keys)
            .withColumn(side, F.pmod(F.xxhash64(*sides[side].columns), side))
        )
        return df.withColumn(
            other, F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        ).repartition(num_partitions, *salted_keys)

    salted_keys = [*keys, *sides]
    return (
        add_salt("_left", "_right")
        .join(add_salt("_right", "_left"), salted_keys)
        .drop(*sides)
    )
