from collections import defaultdict

from clickloom.llm import jobs
from clickloom.llm.exact_dedup import (
    POLYNOMIALS,
    exact_duplicates,
    compute_fingerprints,
)
from clickloom.llm.statements import load_corpus_sql
from tests.compare import assert_matches_sql
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    generate_text,
    make_dirty_docs_df,
)


def expected_groups(texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[text or ""].append(doc_id)
    return {
        doc_id: (max(ids), len(ids), doc_id == max(ids))
        for ids in groups.values()
        for doc_id in ids
    }


def test_report_matches_sql(spark, sample_dir):
    report = jobs.exact_duplicate_report(spark, sample_dir)
    assert assert_matches_sql(report, load_corpus_sql("exact_duplicates"), sample_dir)


def test_handles_edge_cases_and_large_duplicate_group(spark):
    texts = EDGE_CASE_TEXTS | dict.fromkeys(range(100, 900), generate_text(3, 20))
    result = exact_duplicates(make_dirty_docs_df(spark, texts), chunk_bytes=1000)
    assert collect_by_id(result, "keep_id", "group_size", "kept") == expected_groups(
        texts
    )


def test_chunk_hashes_sum_to_full_text_hash(spark):
    text = generate_text(4, 300)
    indexed_bytes = list(enumerate(text.encode()))
    expected_hashes = [
        sum(byte * pow(base, pos, prime) for pos, byte in indexed_bytes) % prime
        for base, prime in POLYNOMIALS
    ]
    for chunk_bytes in (7, 1 << 16):
        fingerprint = (
            compute_fingerprints(
                make_docs_df(spark, {1: text}), chunk_bytes, POLYNOMIALS
            )
            .first()
            .fingerprint
        )
        assert list(fingerprint) == [len(text.encode()), *expected_hashes]


def test_resolves_fingerprint_collisions(spark):
    """With base 1 a fingerprint is the sum of the bytes, so all anagrams collide."""
    texts = dict(
        enumerate(["abcdef", "abcdfe", "bacdef", "abcdef", "abcdfe", "abcdfe"])
    )
    result = exact_duplicates(
        make_docs_df(spark, texts), chunk_bytes=2, polynomials=[(1, 101)]
    )
    assert collect_by_id(result, "keep_id", "group_size", "kept") == expected_groups(
        texts
    )


def test_handles_empty_input(spark):
    assert exact_duplicates(make_docs_df(spark, {})).collect() == []
