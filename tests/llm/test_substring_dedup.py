import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm import jobs
from clickloom.llm.parcels import Buckets
from clickloom.llm.substring_dedup import remove_repeated_passages
from clickloom.llm.suffix_sort import multikey_quicksort
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    generate_text,
    read_texts,
    make_dirty_docs_df,
)


def brute_force_substring_dedup(texts, length):
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        duplicate_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                duplicate_mask[start : start + length] = b"x" * length
        seen.update(windows)
        spans = [run.span() for run in re.finditer(b"x+", duplicate_mask)]
        result[doc_id] = (
            len(data),
            spans,
            bytes(
                byte
                for byte, is_duplicate in zip(data, duplicate_mask)
                if not is_duplicate
            ),
        )
    return result


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([b"\x00" * 5, b"\x00\x00\x00\x00\x01", b"\xff" * 5]),
            min_size=4,
            max_size=4,
        )
    )
)
def test_multikey_quicksort(fragment_lists):
    strings = [b"".join(fragments) for fragments in fragment_lists]
    order, group_starts = multikey_quicksort(
        np.frombuffer(b"".join(strings), np.uint8).reshape(-1, 20)
    )
    assert sorted(order) == list(range(len(strings)))
    assert [strings[row] for row in order] == sorted(strings)
    assert [strings[row] for row in order[group_starts]] == sorted(set(strings))


def test_report_matches_brute_force(spark, sample_dir):
    expected = {
        doc_id: (size, size - len(kept), len(spans), hashlib.sha256(kept).hexdigest())
        for doc_id, (size, spans, kept) in brute_force_substring_dedup(
            read_texts(sample_dir), 50
        ).items()
    }
    report = jobs.repeated_passage_report(spark, sample_dir)
    assert (
        collect_by_id(report, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


def test_handles_edge_cases_and_passage_spanning_buckets(spark):
    passage = generate_text(5, 14)
    rng = random.Random(0)
    texts = EDGE_CASE_TEXTS | {
        9: generate_text(2, 8000),
        10: generate_text(2, 500),
        20: "z" * 49,
        21: "z" * 49,
        22: "y" * 50,
        23: "y" * 50,
    }
    for n in range(100, 1100):
        texts[n] = (
            generate_text(n, 2)
            + passage[rng.randrange(30) : -rng.randrange(1, 30)]
            + generate_text(-n, 2)
        )
    result = remove_repeated_passages(
        make_dirty_docs_df(spark, texts), bucket_bytes=10_000
    )
    assert collect_by_id(
        result, "n_bytes", "spans", "kept"
    ) == brute_force_substring_dedup(texts, 50)


def test_high_frequency_passage_does_not_skew_buckets(spark, monkeypatch):
    """The passage has 2,000 copies; an even distribution would put about 280 anchors in each bucket."""
    shuffle_inputs = []
    original_grouped = Buckets.grouped

    def spy_grouped(buckets, payloads_df):
        shuffle_inputs.append(payloads_df)
        return original_grouped(buckets, payloads_df)

    monkeypatch.setattr(Buckets, "grouped", spy_grouped)
    texts = {
        n: (
            generate_text(n, 9)
            if n % 3
            else "Subscribe to our newsletter and never miss a story"
        )
        for n in range(6000)
    }
    result = remove_repeated_passages(make_docs_df(spark, texts), bucket_bytes=12_000)
    assert collect_by_id(
        result, "n_bytes", "spans", "kept"
    ) == brute_force_substring_dedup(texts, 50)
    for payloads_df in shuffle_inputs:
        records_per_bucket = Counter()
        for bucket, payload in payloads_df.collect():
            records_per_bucket[bucket] += pq.read_metadata(
                pa.BufferReader(payload)
            ).num_rows
        assert max(records_per_bucket.values()) < 500


@pytest.mark.parametrize("length", [3, 13])
def test_matches_brute_force_on_binary_alphabet(spark, length):
    rng = random.Random(length)
    texts = {n: "".join(rng.choices("a\x00", k=rng.randrange(80))) for n in range(60)}
    result = remove_repeated_passages(
        make_docs_df(spark, texts), length, bucket_bytes=400
    )
    assert collect_by_id(
        result, "n_bytes", "spans", "kept"
    ) == brute_force_substring_dedup(texts, length)


def test_preserves_utf8_character_boundaries(spark):
    """The characters around the passage differ, but those before it share a last byte and those after it a first byte."""
    docs = make_docs_df(spark, {1: "é" + "x" * 50 + "é", 2: "ĩ" + "x" * 50 + "è"})
    assert collect_by_id(remove_repeated_passages(docs, whole_characters=True), "kept")[
        2
    ] == ("ĩè".encode(),)


def test_handles_empty_input(spark):
    assert remove_repeated_passages(make_docs_df(spark, {})).collect() == []
