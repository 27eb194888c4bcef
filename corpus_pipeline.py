"""Pipeline that filters and deduplicates raw documents and packs them into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents`` and
``labels`` tables. Every stage except the last preserves all columns of ``docs``, regardless of their names.
Rows with a null ``doc_id`` are dropped, rows are deduplicated by ``doc_id``, null text is treated as empty,
and empty input produces empty output.
"""

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm import packing, toxicity
from clickloom.llm.corpus import documents, workspace
from clickloom.llm.exact_dedup import exact_duplicates
from clickloom.llm.jobs import read
from clickloom.llm.near_dedup import find_near_duplicates
from clickloom.llm.substring_dedup import remove_repeated_passages
from clickloom.sources.scratch import materialize, set_local_scratch_folder

set_local_scratch_folder(tempfile.gettempdir())


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier chain on the labelled documents in ``sf_dir`` and drop the documents it flags as toxic."""
    classifier_chain = toxicity.train(
        read(spark, sf_dir), read(spark, sf_dir, "labels")
    )
    return _filter_kept_docs(docs, toxicity.score(docs, classifier_chain))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with identical text, keeping the largest ``doc_id``."""
    return _filter_kept_docs(docs, exact_duplicates(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each cluster of documents linked by 80% five-word shingle overlap."""
    return _filter_kept_docs(docs, find_near_duplicates(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that appear in an earlier document, and update ``n_chars``.

    Documents whose entire text is removed are dropped.
    """
    deduplicated = remove_repeated_passages(docs, whole_characters=True)
    text_updates = deduplicated.where(F.size("spans") > 0).select(
        "doc_id", F.col("kept").cast("string").alias("rest")
    )
    joined = (
        documents(docs)
        .select("doc_id", F.struct("*").alias("row"))
        .join(text_updates, "doc_id", "left")
    )
    updated_row = F.col("row").withField("text", F.coalesce("rest", "row.text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("rest").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField(
            "n_chars", F.coalesce(n_chars, "row.n_chars")
        )
    return (
        joined.where(~F.col("rest").eqNullSafe(""))
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum and its position in a packed sequence."""
    return packing.pack(
        packing.tokenize_and_split(docs).withColumn("ids_crc32", F.crc32("ids"))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read(spark, sf_dir)
    with workspace(spark) as materialize_result:
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_result(STAGES[-1][1](spark, docs, sf_dir))


def _filter_kept_docs(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Drop the documents whose ``kept`` flag is false.

    The ids to drop are materialized first so Spark knows their size and, when they are small enough,
    can broadcast them instead of shuffling the text.
    """
    with workspace(docs.sparkSession) as materialize_result:
        dropped_ids = materialize_result(
            keep_flags.where(~F.col("kept")).select("doc_id").hint("rebalance")
        )
    return documents(docs).join(dropped_ids, "doc_id", "left_anti").to(docs.schema)
