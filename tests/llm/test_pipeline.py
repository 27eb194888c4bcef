import corpus_pipeline
from clickloom.sources.scratch import materialize
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    generate_text,
    make_dirty_docs_df,
)


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    original = generate_text(20, 200)
    passage = generate_text(21, 60)
    # The abusive text is synthetic test data.
    injected_texts = {
        20: f"{generate_text(22, 60)} stupid idiot, pathetic loser, worthless clown",
        21: original,
        22: f"{original} postscript",
        23: f"{generate_text(23, 80)} {passage}",
        24: f"Ü{passage}ü",
    }
    docs = make_dirty_docs_df(spark, EDGE_CASE_TEXTS | injected_texts)
    input_dtypes, remaining_ids = docs.dtypes, set(EDGE_CASE_TEXTS | injected_texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{20}, {-(2**63), -1, 9}, {22}, {7}]
    ):
        docs, remaining_ids = (
            materialize(stage(spark, docs, sample_dir)),
            remaining_ids - dropped_ids,
        )
        assert docs.dtypes == input_dtypes
        assert set(collect_by_id(docs)) == remaining_ids
    expected = EDGE_CASE_TEXTS | injected_texts | {24: "Üü"}
    assert collect_by_id(docs, "text", "n_chars", "rest") == {
        n: (expected[n], len(expected[n]), 7) for n in remaining_ids
    }
    assert {
        row.doc_id
        for row in corpus_pipeline.STAGES[-1][1](spark, docs, sample_dir).collect()
    } == remaining_ids


def test_handles_empty_input(spark, tmp_path):
    make_docs_df(spark, {}).write.parquet(str(tmp_path / "documents.parquet"))
    spark.sql("SELECT 1L AS doc_id, 1 AS toxic").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
