"""Prefilter a large table with a Bloom filter before it is shuffled for a join with a smaller one."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum filter size in 64-bit words. The filter stays selective up to about eight keys per word.
FILTER_WORDS_CONF = "spark.clickloom.bloomFilterWords"
_DEFAULT_FILTER_WORDS = 1 << 21
_BITS_PER_KEY = 4


def apply_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``probe_df`` whose ``keys`` may occur in ``build_df``, without shuffling ``probe_df``.

    Uses a blocked Bloom filter stored as a table of 64-bit words. Its size is capped by configuration, so
    it can be broadcast however large ``build_df`` is: too many keys only raise the false positive rate.
    The key columns must have the same types on both sides.
    """
    return probe_df.join(*_build_bloom_filter(build_df, keys), "left_semi")


def split_by_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``probe_df`` into rows that pass :func:`apply_bloom_filter` and rows that can skip a join with ``build_df``.

    Each output scans ``probe_df``, so it should be cheap to read.
    """
    cast_keys = build_df.select(
        *(
            F.col(name).try_cast(probe_df.schema[name].dataType).alias(name)
            for name in keys
        )
    )
    bloom, might_contain = _build_bloom_filter(cast_keys, keys)
    return probe_df.join(bloom, might_contain, "left_semi"), probe_df.join(
        bloom, might_contain, "left_anti"
    )


def _build_bloom_filter(
    build_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return the broadcast table of filter words and the join condition that tests membership."""
    num_words = int(
        build_df.sparkSession.conf.get(FILTER_WORDS_CONF, str(_DEFAULT_FILTER_WORDS))
    )
    key_hash = F.xxhash64(*keys)
    word_index = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_words
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom = build_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return F.broadcast(bloom), might_contain
