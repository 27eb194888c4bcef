import itertools
import random

import numpy as np
import pytest

from clickloom.llm import arrays, jobs, superminhash
from clickloom.llm.near_dedup import choose_lsh_bands, find_near_duplicates
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    generate_text,
    read_texts,
    make_dirty_docs_df,
)


def brute_force_near_dedup(texts, width):
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            b" ".join(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    components = {doc_id: {doc_id} for doc_id in texts}
    for (a, first), (b, second) in itertools.combinations(
        sorted(shingles.items(), key=lambda item: len(item[1])), 2
    ):
        if (
            first
            and 5 * len(first) >= 4 * len(second)
            and 9 * len(first & second) >= 4 * (len(first) + len(second))
        ):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingles[doc_id]), min(ids), doc_id == min(ids))
        for doc_id, ids in components.items()
    }


def mutate_text(text, seed, changes):
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), changes):
        words[pos] = f"edit{seed}"
    return " ".join(words)


def test_report_matches_brute_force(spark, sample_dir):
    result = collect_by_id(
        jobs.near_duplicate_report(spark, sample_dir),
        "n_shingles",
        "component_id",
        "kept",
    )
    assert result == brute_force_near_dedup(read_texts(sample_dir), 4)


def test_handles_edge_cases_transitive_duplicates_and_skewed_buckets(spark):
    base = generate_text(6, 120)
    passage = generate_text(7, 90)
    chain = generate_text(8, 500).split()
    boundary = generate_text(9, 104).split()
    texts = EDGE_CASE_TEXTS | {12: "X", 13: "É", 14: "é"}
    texts |= {n: mutate_text(base, n, 1 + n % 4) for n in range(100, 220)}
    texts |= {n: f"{passage} {generate_text(n, 8 + n % 30)}" for n in range(300, 380)}
    texts |= {400 + n: " ".join(chain[9 * n : 9 * n + 100]) for n in range(40)}
    texts |= {
        500: " ".join(boundary),
        501: " ".join(boundary[:84]),
        502: " ".join(boundary[21:]),
    }
    result = collect_by_id(
        find_near_duplicates(make_dirty_docs_df(spark, texts), block_size=8),
        "n_shingles",
        "component_id",
        "kept",
    )
    assert result == brute_force_near_dedup(texts, 5)
    assert (result[501], result[502]) == ((80, 500, False), (79, 502, True))


def test_early_stopping_preserves_signatures():
    def compute_reference_signature(elements, size):
        signature = [size << 32] * size
        for element in elements:
            slots = list(range(size))
            state = np.array([element])
            for rank in range(size):
                state = arrays.mix64(state)
                high, low = divmod(int(state[0]), 1 << 32)
                swap_index = rank + (high * (size - rank) >> 32)
                slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
                signature[slots[rank]] = min(signature[slots[rank]], rank << 32 | low)
        return signature

    sets = [arrays.mix64(np.arange(count)) for count in (1, 2, 9, 200)]
    assert superminhash.compute_signatures(sets, 16).tolist() == [
        compute_reference_signature(elements, 16) for elements in sets
    ]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = arrays.mix64(np.arange(2000 * 60)).reshape(2000, 60)
    first, second = (
        superminhash.compute_signatures(list(subsets), 128)
        for subsets in (unions[:, :45], unions[:, 15:])
    )
    estimates = (first == second).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 128


@pytest.mark.parametrize("threshold", [0.05, 0.5, 0.8, 1.0])
def test_lsh_banding_has_low_false_negative_rate_at_threshold(threshold):
    bands, rows = choose_lsh_bands(threshold)
    assert (1 - threshold**rows) ** bands < 1e-6


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_docs_df(spark, {})).collect() == []
