import numpy as np
import pytest

from clickloom.llm import jobs, toxicity
from clickloom.llm.classifier_chain import Features, fit_chain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    generate_text,
    make_dirty_docs_df,
)


@pytest.fixture(scope="module")
def chain(spark, large_dir):
    return toxicity.train(
        jobs.read(spark, large_dir),
        jobs.read(spark, large_dir, "labels").where("doc_id % 4 > 0"),
    )


def test_held_out_precision_and_recall(spark, large_dir, chain):
    held_out_df = (
        jobs.read(spark, large_dir, "labels")
        .where("doc_id % 4 = 0")
        .selectExpr("doc_id", "toxic = 1 AS truth")
    )
    scored_df = toxicity.score(jobs.read(spark, large_dir), chain).join(
        held_out_df, "doc_id"
    )
    counts = {
        (label, predicted): count
        for label, predicted, count in scored_df.groupBy("truth", "toxic")
        .count()
        .collect()
    }
    assert counts[True, True] > 9 * counts.get((False, True), 0)
    assert counts[True, True] > 9 * counts.get((True, False), 0)


def test_handles_edge_cases_and_scores_categories(spark, chain):
    # The abusive texts are synthetic test data.
    toxic_texts = {
        20: f"{generate_text(1, 60)} You IDIOT, you stupid moron.",
        21: f"{generate_text(1, 60)} Worthless scum and trash!",
    }
    scored_df = toxicity.score(
        make_dirty_docs_df(spark, EDGE_CASE_TEXTS | toxic_texts), chain
    )
    result = collect_by_id(scored_df, "kept", "p_insult", "p_contempt", "p_threat")
    assert {doc_id: row[0] for doc_id, row in result.items()} == dict.fromkeys(
        EDGE_CASE_TEXTS, True
    ) | {20: False, 21: False}
    assert result[20][1] > 0.5 > result[20][2] and result[21][2] > 0.5 > result[21][1]
    assert result[20][3] == 0


def test_detects_toxicity_at_end_of_long_text(spark, chain):
    # The abusive text is synthetic test data.
    texts = {
        1: generate_text(1, 30_000),
        2: f"{generate_text(1, 30_000)} Stupid idiot, pathetic loser, worthless scum.",
    }
    assert collect_by_id(
        toxicity.score(make_docs_df(spark, texts), chain), "toxic"
    ) == {1: (False,), 2: (True,)}


def test_chain_uses_earlier_predictions_without_label_leakage():
    rng = np.random.default_rng(0)
    has_term = rng.random((600, 400)) < 0.03
    rows, terms = np.nonzero(has_term)
    signal = has_term[:, :12].any(axis=1).astype(float)
    noise = (rng.random(600) < 0.1).astype(float)
    partial_labels = np.where(np.arange(600) < 60, signal, np.nan)
    labels = {"noise": noise, "first": signal, "scarce": partial_labels}
    chain, held_out_probs = fit_chain(
        Features(600, rows, terms, np.ones(len(rows))), labels, np.arange(600) % 3
    )
    assert abs(np.corrcoef(held_out_probs[:, 0], noise)[0, 1]) < 0.15
    assert chain.links["scarce"].earlier_weights[1] > 2
    assert ((held_out_probs[:, 2] > 0.5) == signal).mean() > 0.95


def test_trains_on_custom_label_columns_within_sample_limits(spark):
    texts = {
        n: f"{generate_text(n, 30)} {'zork' if n % 4 == 0 else ''}" for n in range(200)
    }
    labels = spark.sql(
        "SELECT id AS doc_id, id % 4 = 0 AS rude, if(id = 1, NULL, int(rude)) AS bad FROM range(200)"
    )
    docs = make_docs_df(spark, texts)
    chain = toxicity.train(
        docs,
        labels.union(labels),
        ("rude", "bad"),
        max_examples=150,
        max_example_bytes=20_000,
    )
    assert collect_by_id(toxicity.score(docs, chain), "toxic") == {
        n: (n % 4 == 0,) for n in texts
    }


def test_handles_empty_training_set_and_empty_input(spark, sample_dir):
    chain = toxicity.train(
        make_docs_df(spark, {}), jobs.read(spark, sample_dir, "labels")
    )
    assert collect_by_id(
        toxicity.score(make_docs_df(spark, {1: "idiot"}), chain), "kept"
    ) == {1: (True,)}
    assert toxicity.score(make_docs_df(spark, {}), chain).collect() == []
