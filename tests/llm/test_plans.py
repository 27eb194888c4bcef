"""Tests for the physical plan properties that determine whether an operator scales."""

import re

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from clickloom.llm import jobs, sentence_pieces
from tests.llm.samples import make_docs_df, generate_text
from tests.test_query_plans import get_physical_plan


@pytest.mark.parametrize(
    "job", [jobs.formatted_conversations, jobs.quality_report, jobs.license_report]
)
def test_job_does_not_run_python_on_executors(spark, tmp_path, monkeypatch, job):
    make_docs_df(spark, {1: generate_text(1, 60)}).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    # The conversation turn is synthetic test data.
    turn_df = spark.sql(
        "SELECT 1L AS conv_id, 0L AS turn, 'user' AS role, 'hi' AS text"
    )
    turn_df.write.parquet(str(tmp_path / "conversations.parquet"))
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    # Disallow createDataFrame: rows created in Python would reach Spark through Arrow or an RDD.
    monkeypatch.delattr(SparkSession, "createDataFrame")
    plans.append(get_physical_plan(job(spark, str(tmp_path))))
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans))


def test_encoding_shuffles_texts_once_and_chunks_twice(spark):
    encoded_df = sentence_pieces.encode(
        make_docs_df(spark, {n: generate_text(n, 50) for n in range(20)}),
        bucket_bytes=2000,
    )
    encoded_df.collect()
    final_plan = get_physical_plan(encoded_df).split("== Initial Plan ==")[0]
    assert (
        len(re.findall("- Exchange", final_plan)),
        final_plan.count("ReusedExchange"),
    ) == (3, 1)
