"""Input normalization and intermediate table management shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators.relational import first_per_key
from clickloom.session import TUNING_CONFIG, defaults
from clickloom.sources.scratch import materialize, temporary_tables

_CORPUS_SPARK_CONF = TUNING_CONFIG | {
    # A step's shuffle files are never read again once its table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Limit Arrow batch size because each batch is held both off-heap and in the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}
_PAIRS_PER_SHARD = 256


def documents(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by ``doc_id``, preserving all columns.

    Rows with a null ``doc_id`` are dropped because results could not reference them. For duplicate
    ids, the row with the greatest ``text`` is kept. Only the ids are shuffled unless duplicates
    are found.
    """
    valid_docs = docs.where(F.col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return valid_docs
    rows = valid_docs.select("doc_id", F.struct("*").alias("row"))
    return first_per_key(
        rows, ["doc_id"], F.desc("row.text"), F.col("row").cast("string")
    ).select("row.*")


def select_texts(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_columns``, then apply :func:`documents`. Null text becomes empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            text.alias("text"),
            *extra_columns,
        )
    )


def total_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scope whose materialized tables are deleted on exit. Yield a function that persists a result beyond it."""
    with defaults(spark, _CORPUS_SPARK_CONF), temporary_tables(spark) as persist_result:
        yield persist_result


def join_pair_values(
    pairs: DataFrame, values: DataFrame, column: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Join ``column`` onto both sides of each (``doc_id``, ``other_id``) pair, the second as ``other_<column>``.

    ``values`` must be unique on ``doc_id`` and ``keys``. The join is salted to avoid skew: the pairs of
    a frequent ``other_id`` are split into shards, and its values are replicated to each shard.
    """
    shard_counts = materialize(
        pairs.groupBy("other_id").agg(
            F.ceil(F.count("*") / _PAIRS_PER_SHARD).alias("shard")
        )
    )
    pairs = materialize(
        pairs.join(shard_counts, "other_id").withColumn(
            "shard", F.pmod(F.xxhash64("doc_id"), "shard")
        )
    )
    other_values = values.select(
        F.col("doc_id").alias("other_id"), *keys, F.col(column).alias(f"other_{column}")
    )
    replicated_values = other_values.join(
        pairs.select("other_id", "shard").distinct(), "other_id"
    )
    pairs_with_values = pairs.join(values.select("doc_id", *keys, column), "doc_id")
    return pairs_with_values.join(replicated_values, ["other_id", "shard", *keys]).drop(
        "shard"
    )
