import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickloom.llm import jobs, robust
from clickloom.llm.quality import score_quality
from clickloom.llm.statements import load_corpus_sql
from tests.compare import assert_matches_sql
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    generate_text,
    make_dirty_docs_df,
)


def test_report_matches_sql_and_labels(spark, sample_dir):
    report = jobs.quality_report(spark, sample_dir)
    assert assert_matches_sql(
        report.drop("distance", "kept"), load_corpus_sql("text_statistics"), sample_dir
    )
    labeled_df = report.where("NOT base_failed").join(
        jobs.read(spark, sample_dir, "labels"), "doc_id"
    )
    keep_rates = dict(
        labeled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.4


def test_handles_edge_cases(spark, tmp_path):
    texts = EDGE_CASE_TEXTS | {
        20: "a b c d a b c\n \n \nx\nx\nx ",
        21: generate_text(3, 49),
        22: generate_text(3, 50),
    }
    make_docs_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result = score_quality(make_dirty_docs_df(spark, texts))
    assert_matches_sql(
        result.drop("distance", "kept"),
        load_corpus_sql("text_statistics"),
        str(tmp_path),
    )
    assert {
        doc_id for doc_id, (kept,) in collect_by_id(result, "kept").items() if kept
    } == {-(2**63), 9, 10, 22, 2**63 - 1}


def test_detects_outliers_per_source(spark):
    def make_table_text(seed):
        return generate_text(seed, 90).replace(" ", " | ")

    rows = [
        (n, make_table_text(n) if n < 12 else generate_text(n, 90), "en", "news")
        for n in range(60)
    ]
    rows += [(n, make_table_text(n), "en", "tables") for n in range(100, 140)] + [
        (140, generate_text(0, 90), "en", "tables")
    ]
    rows += [(n, generate_text(n, 90), "de", None) for n in range(200, 240)] + [
        (240, make_table_text(0), "de", "tiny")
    ]
    result = collect_by_id(score_quality(make_docs_df(spark, rows)), "kept")
    assert {doc_id for doc_id, (kept,) in result.items() if not kept} == {
        *range(12),
        140,
        240,
    }


def test_rejects_long_texts_with_line_or_ngram_repetition_but_allows_minor_repetition(
    spark,
):
    # The repetitive texts are synthetic test data.
    texts = {n: generate_text(n, 300) for n in range(60)} | {
        100: generate_text(100, 2400, 60)
        + "".join(f"\n{generate_text(n, 1)}" for n in [*range(20), *range(19, -1, -1)]),
        101: f"{generate_text(101, 1000)}\n{generate_text(101, 250, 13)}",
        102: f"{generate_text(102, 60)}\n{generate_text(102, 12)}",
        103: f"{generate_text(103, 24_000)}\n{generate_text(103, 360)}",
    }
    result = collect_by_id(
        score_quality(make_docs_df(spark, texts)), "base_failed", "kept"
    )
    assert not any(failed for failed, _ in result.values())
    assert {doc_id for doc_id, (_, kept) in result.items() if not kept} == {100, 101}


def test_robust_estimate_matches_pointwise_concentration_steps(spark):
    rng = np.random.default_rng(0)
    points = rng.multivariate_normal(
        [1, 2, 3], [[1, 0.9, 0], [0.9, 1, 0.2], [0, 0.2, 2]], 2000
    )
    points[:400] = rng.normal([4, -1, 3], 0.5, (400, 3))
    subset = points[400:]
    for _ in range(30):
        centred = points - subset.mean(axis=0)
        expected = np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(np.cov(subset.T)), centred
        )
        subset = points[np.argsort(expected)[:1500]]

    columns = {f"x{i}": points[:, i] for i in range(3)}
    points_df = spark.createDataFrame(
        pa.table({"doc_id": range(2000), "cohort": ["all"] * 2000} | columns)
    )
    scored_df = robust.with_estimates(
        points_df, robust.fit(points_df, [1e-6] * 3)
    ).withColumn("d", robust.squared_distance(3))
    actual = np.array(
        [distance for _, (distance,) in sorted(collect_by_id(scored_df, "d").items())]
    )
    assert np.corrcoef(actual, expected)[0, 1] > 0.999
    assert np.median(expected / actual) == pytest.approx(1.61, rel=0.03)
    assert actual[:400].min() > actual[400:].max()


def test_handles_empty_input(spark):
    assert score_quality(make_docs_df(spark, {})).collect() == []
