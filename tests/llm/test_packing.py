import math
import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickloom.llm import byte_bpe, jobs, packing
from clickloom.llm.arrays import Texts
from clickloom.llm.bin_packing import (
    best_fit_decreasing,
    plan_bins,
    reduce_by_dominance,
)
from clickloom.session import setting
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    read_texts,
    make_dirty_docs_df,
)

CAPACITY = 30
FRAGMENTS = [
    *" \n\r\t.,'!a1Zéà× \u0085 　\x1c\x7f漢🙂",
    "  ",
    "'s",
    "word",
    "<|endoftext|>",
]


@cache
def definition(name=packing.DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


@cache
def library(name=packing.DEFAULT_TOKENIZER):
    return Tokenizer.from_buffer(definition(name))


@cache
def fewest_bins(lengths, rooms=()):
    if not lengths:
        return len(rooms)
    choices = [
        (*rooms[:i], free - lengths[0], *rooms[i + 1 :])
        for i, free in enumerate((*rooms, CAPACITY))
    ]
    return min(
        fewest_bins(lengths[1:], tuple(sorted(choice)))
        for choice in choices
        if min(choice) >= 0
    )


def expected_pieces(texts, capacity):
    pieces = {}
    for doc_id, text in texts.items():
        ids = np.array(
            [*library().encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, end in enumerate(range(len(ids), 0, -capacity)[::-1]):
            start = max(0, end - capacity)
            pieces[doc_id, piece] = start, end - start, ids[start:end].tobytes()
    return pieces


def check_sequence_lengths(rows, capacity):
    """Assert that each sequence's pieces are contiguous and within capacity, and return the sequence lengths."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return list(sequence_lengths.values())


@pytest.mark.parametrize("name", [packing.DEFAULT_TOKENIZER, "word_bpe_49k.json"])
@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1
    )
)
def test_encoder_matches_reference_tokenizer(name, texts):
    batch = Texts.of(pa.table({"doc_id": range(len(texts)), "text": texts}))
    expected = [
        library(name).encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert byte_bpe.encoder(definition(name)).encode(batch).to_pylist() == expected


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(1, CAPACITY) | st.integers(6, 14), max_size=9))
def test_dominance_reduction_preserves_optimal_bin_count(lengths):
    fixed_bins, remaining_counts = reduce_by_dominance(
        np.bincount(np.array(lengths, int), minlength=CAPACITY + 1)
    )
    remaining = np.repeat(np.arange(CAPACITY + 1), remaining_counts).tolist()
    packed = [
        length
        for bins in fixed_bins
        for length, count in bins.content
        for _ in range(count * bins.count)
    ]
    assert sorted(packed + remaining) == sorted(lengths) and all(
        bins.room >= 0 for bins in fixed_bins
    )
    assert sum(bins.count for bins in fixed_bins) + fewest_bins(
        tuple(remaining)
    ) == fewest_bins(tuple(sorted(lengths)))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, CAPACITY), max_size=200))
def test_batched_best_fit_matches_sequential_best_fit(lengths):
    free_space = []
    for length in sorted(lengths, reverse=True):
        free_space = (
            free_space
            if max(free_space, default=0) >= length
            else [*free_space, CAPACITY]
        )
        free_space[
            free_space.index(min(free for free in free_space if free >= length))
        ] -= length
    plan = best_fit_decreasing(
        np.bincount(np.array(lengths, int), minlength=CAPACITY + 1)
    )
    assert sorted(bins.room for bins in plan for _ in range(bins.count)) == sorted(
        free_space
    )


def test_plan_stays_small_for_billions_of_items():
    counts = {length: 10**10 // length for length in range(1, 2049)}
    plan = plan_bins(counts, 2048)
    planned_counts = Counter()
    for bins in plan:
        for length, count in bins.content:
            planned_counts[length] += count * bins.count
    assert planned_counts == counts and len(plan) < 3 * 2048


def test_report_has_expected_pieces_and_near_optimal_packing(spark, sample_dir):
    rows = jobs.packing_report(spark, sample_dir).collect()
    expected = expected_pieces(read_texts(sample_dir), 2048)
    expected_rows = [
        (*key, start, length, zlib.crc32(ids))
        for key, (start, length, ids) in expected.items()
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected_rows)
    lengths = check_sequence_lengths(rows, 2048)
    assert len(lengths) <= 1.005 * math.ceil(sum(lengths) / 2048)


def test_handles_edge_cases_and_skewed_lengths(spark):
    texts = EDGE_CASE_TEXTS | dict.fromkeys(range(100, 3000), "three short words")
    packed_df = packing.pack(
        packing.tokenize_and_split(make_dirty_docs_df(spark, texts), 64), 64
    )
    rows = packed_df.collect()
    assert sorted(row[:5] for row in rows) == [
        (*key, *values) for key, values in sorted(expected_pieces(texts, 64).items())
    ]
    check_sequence_lengths(rows, 64)
    sequences = dict(
        packing.assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )


def test_balances_partitions_when_few_long_pieces_hold_most_tokens(spark):
    pieces = spark.sql(
        "SELECT id AS doc_id, 0 AS piece, if(id < 300, 2048L, 1 + id % 4) AS length FROM range(20000)"
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        tokens_per_partition = [
            total
            for _, total in packing.pack(pieces)
            .groupBy(F.spark_partition_id())
            .sum("length")
            .collect()
        ]
    assert max(tokens_per_partition) < sum(tokens_per_partition) / 3


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="between 1 and 8"):
        packing.pack(spark.sql("SELECT 1L AS doc_id, 0 AS piece, 9L AS length"), 8)


def test_handles_empty_input(spark):
    assert (
        packing.pack(packing.tokenize_and_split(make_docs_df(spark, {}))).collect()
        == []
    )
