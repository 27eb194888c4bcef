"""Deduplicate substrings across documents with a distributed sparse suffix array, keeping the earliest copy.

A *window* is a substring of ``min_bytes`` bytes, and a *seed* is a substring of about half that length.
A window's *anchor* is the position of its lowest-hash seed (its minimizer). This depends only on the
window's content, so equal windows have the same anchor offset, and sorting only the suffixes at anchors
misses no matches. Adjacent windows usually share an anchor: 50-byte windows give one per 14 bytes of text.

1. Drop anchors whose seed occurs in only one document, since they cannot match. Seeds that sampling
   identifies as *common* skip this check, so their anchors are never concentrated in one task.
2. Range-partition the remaining suffixes by their leading bytes, using sampled range bounds. Each bound
   ends in a document id, which spreads a very frequent passage over many buckets to avoid skew.
3. Sort each bucket with multikey quicksort so that equal windows are adjacent.
4. Where a range bound separates suffixes with the same leading bytes, compare each bucket's first
   occurrences of those windows across buckets.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm import arrays
from clickloom.llm.arrays import Texts
from clickloom.llm.corpus import select_texts, total_bytes, workspace
from clickloom.llm.parcels import (
    PAYLOAD_SCHEMA,
    TEXT_SCHEMA,
    Buckets,
    deserialize_bucket,
)
from clickloom.llm.suffix_sort import longest_common_prefix, multikey_quicksort
from clickloom.llm.workers import ship_package
from clickloom.sources.scratch import materialize

# Each row covers ``windows`` consecutive windows, beginning at ``start``, that share the anchor at ``start + lead``.
_ANCHOR_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int32()),
        ("lead", pa.int16()),
        ("windows", pa.int16()),
    ]
)
_SEEDED_ANCHOR_SCHEMA = _ANCHOR_SCHEMA.append(pa.field("seed", pa.int32()))
_MATCH_SCHEMA = "doc_id long, start int, end int, boundary_window binary"
_SPAN_COLUMNS = ("doc_id", "start", "end")
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"

_MAX_SEED_BYTES = 24
_MAX_WINDOW_BYTES = 4096
_WINDOWS_PER_BATCH = 1 << 15
_SAMPLES_PER_BUCKET = 64
_MAX_SAMPLES = 1 << 22
_SAMPLE_FRACTION = 0.02


@dataclass(frozen=True)
class _WindowConfig:
    """Lengths in bytes. A suffix is shuffled as its *context*: the preceding ``slack`` bytes and its first ``window`` bytes."""

    window: int

    @property
    def seed(self) -> int:
        return min(_MAX_SEED_BYTES, self.window // 2)

    @property
    def slack(self) -> int:
        return self.window - self.seed

    @property
    def context(self) -> int:
        return self.slack + self.window


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    whole_characters: bool = False,
    bucket_bytes: int = 1 << 23,
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-byte substring that also occurs in a document with a lower id.

    Returns one row per document with ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start`` and
    exclusive ``end``, as zero-based UTF-8 byte offsets) and the ``kept`` bytes. Substrings are matched on the
    original input and never cross document boundaries; duplicates within a single document are preserved.
    With ``whole_characters``, partially covered characters are preserved so that ``kept`` is valid UTF-8.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Null and duplicate ids
    are handled as in :func:`~clickloom.llm.corpus.select_texts`, other columns are ignored, and empty input
    returns no rows. Each task processes about ``bucket_bytes`` of text, or one document if that is larger.
    """
    if not 2 <= min_bytes <= _MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must lie between 2 and {_MAX_WINDOW_BYTES}")
    spark = docs.sparkSession
    shape = _WindowConfig(min_bytes)
    texts = select_texts(docs)
    ship_package(spark)
    corpus_bytes = total_bytes(texts)
    buckets = Buckets.for_bytes(spark, corpus_bytes, bucket_bytes)
    sample = _sample_suffixes(texts, shape, corpus_bytes, buckets.count)
    range_bounds = spark.sparkContext.broadcast(
        _compute_range_bounds(sample, shape, buckets.count)
    )
    common = spark.sparkContext.broadcast(_find_common_seeds(sample))
    bucketed_texts = buckets.deal_texts(texts)

    by_seed = buckets.deal(texts, partial(_partition_anchors, shape, buckets, common))
    shared_anchors = buckets.grouped(
        by_seed.applyInArrow(
            lambda payloads: _filter_shared_anchors(buckets, common, payloads),
            PAYLOAD_SCHEMA,
        )
    )
    suffixes = bucketed_texts.cogroup(shared_anchors).applyInArrow(
        lambda text_payloads, anchor_payloads: _partition_suffixes(
            shape, buckets, range_bounds, text_payloads, anchor_payloads
        ),
        PAYLOAD_SCHEMA,
    )
    with workspace(spark) as checkpoint:
        by_range = buckets.grouped(suffixes)
        matches = checkpoint(
            by_range.applyInArrow(
                lambda payloads: _match_bucket(shape, range_bounds, payloads),
                _MATCH_SCHEMA,
            )
        )
        duplicate_spans = (
            matches.where("boundary_window IS NULL")
            .select(*_SPAN_COLUMNS)
            .union(checkpoint(_match_across_buckets(matches)))
        )

    spans = buckets.deal(
        duplicate_spans,
        lambda batches: map(buckets.by_document, map(pa.table, batches)),
    )
    return bucketed_texts.cogroup(spans).applyInArrow(
        lambda left, right: _remove_spans(whole_characters, left, right), _RESULT_SCHEMA
    )


def _iter_anchors(
    shape: _WindowConfig, texts: Texts
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield the anchors in ``texts`` and their seed hashes in batches."""
    for batch_start in range(0, len(texts.data) - shape.window + 1, _WINDOWS_PER_BATCH):
        hashes = _hash_seeds(
            texts.data[
                batch_start : batch_start + _WINDOWS_PER_BATCH + shape.window - 1
            ],
            shape.seed,
        )
        # Pack the position into the low bits so that the minimum also gives the argmin, taking the leftmost on ties.
        minimizers = _sliding_minimum(
            hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64),
            shape.slack + 1,
        )
        run_starts = np.flatnonzero(arrays.mark_run_starts(minimizers))
        anchor_pos = (minimizers[run_starts] & 0xFFFFFFFF).astype(np.int64)
        doc_idx = np.searchsorted(texts.offsets, batch_start + anchor_pos, "right") - 1
        text_start = texts.offsets[doc_idx] - batch_start
        text_end = texts.offsets[doc_idx + 1] - batch_start
        start = np.maximum(run_starts, text_start)
        n_windows = (
            np.minimum(
                np.append(run_starts[1:], len(minimizers)), text_end - shape.window + 1
            )
            - start
        )
        valid_idx = np.flatnonzero(n_windows > 0)
        columns = (
            texts.doc_ids[doc_idx],
            start - text_start,
            anchor_pos - start,
            n_windows,
        )
        yield pa.table(
            [column[valid_idx] for column in columns], _ANCHOR_SCHEMA
        ), hashes[anchor_pos[valid_idx]]


def _hash_seeds(data: np.ndarray, length: int) -> np.ndarray:
    blocks = np.ascontiguousarray(arrays.sliding_uint64(data))
    count = len(data) - length + 1
    hashes = np.zeros(count, np.uint64)
    for offset in range(0, length, 8):
        block = blocks[offset : offset + count]
        hashes += (
            block
            if offset + 8 <= length
            else block & arrays.LOW_BYTE_MASKS[length - offset]
        )
        hashes *= arrays.GOLDEN_RATIO_64
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _fold_to_int32(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ hashes >> 32).astype(np.int32)


def _partition_anchors(
    shape: _WindowConfig,
    buckets: Buckets,
    common: Broadcast,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.Table]:
    """Partition anchors by seed hash, or by document id for common seeds to avoid skew."""
    for texts in arrays.iter_text_blocks(batches):
        for anchors, hashes in _iter_anchors(shape, texts):
            seeds = _fold_to_int32(hashes)
            doc_ids = anchors["doc_id"].to_numpy().view(np.uint64)
            bucket = buckets.of(
                np.where(arrays.isin_sorted(seeds, common.value), doc_ids, hashes)
            )
            yield anchors.append_column("seed", [seeds]).append_column(
                "bucket", [bucket]
            )


def _filter_shared_anchors(
    buckets: Buckets, common: Broadcast, payloads: pa.Table
) -> pa.Table:
    """Keep anchors whose seed hash is common or occurs in multiple documents, and repartition them by document."""
    anchors = deserialize_bucket(payloads, _SEEDED_ANCHOR_SCHEMA)
    seeds = anchors["seed"].to_numpy()
    sorted_keys = np.sort(seeds.astype(np.int64) << 32 | np.arange(len(anchors)))
    order = sorted_keys & 0xFFFFFFFF
    is_run_start = arrays.mark_run_starts(sorted_keys >> 32)
    is_repeated = ~(is_run_start & np.append(is_run_start[1:], True))
    order = order[is_repeated]
    is_run_start = is_run_start[is_repeated]
    doc_ids = anchors["doc_id"].to_numpy()[order]
    is_shared = arrays.isin_sorted(seeds, common.value)
    is_shared[order] |= arrays.reduce_over_runs(
        np.minimum, doc_ids, is_run_start
    ) < arrays.reduce_over_runs(np.maximum, doc_ids, is_run_start)
    return buckets.pack(
        buckets.by_document(anchors.drop_columns("seed").filter(is_shared))
    )


def _extract_contexts(
    shape: _WindowConfig, texts: Texts, anchors: pa.Table
) -> np.ndarray:
    """Return one row of context bytes per anchor, zeroing the bytes outside its windows."""
    doc_id, start, anchor_offset, n_windows = (
        anchors[name].to_numpy() for name in _ANCHOR_SCHEMA.names
    )
    doc_order = np.argsort(texts.doc_ids)
    anchor_pos = (
        texts.offsets[doc_order[np.searchsorted(texts.doc_ids[doc_order], doc_id)]]
        + start
        + anchor_offset
    )
    contexts = sliding_window_view(
        np.pad(texts.data, (shape.slack, shape.window)), shape.context
    )[anchor_pos]
    relative_pos = (
        np.arange(shape.context, dtype=np.int16)
        - (shape.slack - anchor_offset)[:, None]
    )
    contexts *= (
        relative_pos.view(np.uint16)
        < (n_windows + shape.window - 1).view(np.uint16)[:, None]
    )
    return contexts


def _build_range_keys(
    shape: _WindowConfig, contexts: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Build each suffix's range partition key: its leading bytes followed by its document id."""
    id_bytes = doc_ids.astype(">i8").view(np.uint8).reshape(-1, 8)
    return _to_byte_strings(
        np.hstack((contexts[:, shape.slack : shape.slack + shape.seed], id_bytes))
    )


def _to_byte_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def _sample_suffixes(
    texts: DataFrame, shape: _WindowConfig, corpus_bytes: int, n_buckets: int
) -> pa.Table:
    """Collect the range ``key`` and ``seed`` hash of a bounded sample. It affects load balancing, never results."""
    target_samples = min(_SAMPLES_PER_BUCKET * (n_buckets - 1), _MAX_SAMPLES)
    expected_anchors = max(1.0, 2 * corpus_bytes / (shape.slack + 2))
    fraction = min(
        1.0,
        max(_SAMPLE_FRACTION, _SAMPLES_PER_BUCKET * target_samples / expected_anchors),
    )

    def sample_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.iter_text_blocks(batches):
            rng = np.random.default_rng(arrays.mix64(block.doc_ids[:1]))
            samples = [_SEEDED_ANCHOR_SCHEMA.empty_table()]
            for anchors, hashes in _iter_anchors(shape, block):
                is_sampled = rng.random(len(anchors)) < target_samples / (
                    fraction * expected_anchors
                )
                samples.append(
                    anchors.append_column("seed", [_fold_to_int32(hashes)]).filter(
                        is_sampled
                    )
                )
            anchors = pa.concat_tables(samples)
            keys = _build_range_keys(
                shape,
                _extract_contexts(shape, block, anchors),
                anchors["doc_id"].to_numpy(),
            )
            yield pa.record_batch(
                {
                    "key": pa.array(keys.tolist(), pa.binary()),
                    "seed": anchors["seed"].to_numpy(),
                }
            )

    return (
        texts.sample(fraction=fraction, seed=0)
        .mapInArrow(sample_partition, "key binary, seed int")
        .limit(4 * target_samples)
        .toArrow()
    )


def _compute_range_bounds(
    sample: pa.Table, shape: _WindowConfig, n_buckets: int
) -> np.ndarray:
    """Return up to ``n_buckets`` - 1 range bounds that partition the suffixes evenly."""
    keys = np.sort(np.array(sample["key"].to_pylist(), f"S{shape.seed + 8}"))
    return keys[np.arange(1, n_buckets) * len(keys) // n_buckets] if len(keys) else keys


def _find_common_seeds(sample: pa.Table) -> np.ndarray:
    """Return the sorted seed hashes sampled more than once. A hot key that could fill a bucket is almost surely included."""
    seeds, counts = np.unique(sample["seed"].to_numpy(), return_counts=True)
    return seeds[counts > 1]


def _partition_suffixes(
    shape: _WindowConfig,
    buckets: Buckets,
    range_bounds: Broadcast,
    texts: pa.Table,
    anchors: pa.Table,
) -> pa.Table:
    """Extract the suffixes at a document bucket's shared anchors and range-partition them."""
    anchors = deserialize_bucket(anchors, _ANCHOR_SCHEMA)
    contexts = _extract_contexts(
        shape, Texts.of(deserialize_bucket(texts, TEXT_SCHEMA)), anchors
    )
    bucket = np.searchsorted(
        range_bounds.value,
        _build_range_keys(shape, contexts, anchors["doc_id"].to_numpy()),
    )
    column = pa.Array.from_buffers(
        pa.binary(shape.context), len(contexts), [None, pa.py_buffer(contexts.ravel())]
    )
    return buckets.pack(
        anchors.append_column("context", column).append_column("bucket", [bucket])
    )


def _match_bucket(
    shape: _WindowConfig, range_bounds: Broadcast, payloads: pa.Table
) -> pa.Table:
    """Sort one range of suffixes and return the spans to remove, plus windows that may also occur in other ranges."""
    suffixes = deserialize_bucket(
        payloads, _ANCHOR_SCHEMA.append(pa.field("context", pa.binary(shape.context)))
    )
    contexts = np.ndarray(
        (len(suffixes), shape.context),
        np.uint8,
        suffixes["context"].chunk(0).buffers()[1],
    )
    doc_id, start, anchor_offset, n_windows = (
        suffixes[name].to_numpy() for name in _ANCHOR_SCHEMA.names
    )
    extents = np.column_stack((anchor_offset, n_windows)).view(np.uint8)
    order, is_run_start = multikey_quicksort(
        np.hstack((contexts[:, shape.slack :], contexts[:, : shape.slack], extents))
    )

    # Entire contexts match within a duplicated passage, so only first occurrences need a per-window comparison.
    is_duplicate = _has_earlier_document(doc_id[order], is_run_start)
    duplicates = order[is_duplicate]
    originals = order[~is_duplicate]
    matches = [
        _build_match_table(
            doc_id[duplicates],
            start[duplicates],
            start[duplicates] + n_windows[duplicates] - 1 + shape.window,
        )
    ]
    matches.extend(
        _match_windows(
            shape,
            suffixes.select(_ANCHOR_SCHEMA.names).take(originals),
            contexts[originals],
            range_bounds.value,
        )
    )
    return pa.concat_tables(matches)


def _match_windows(
    shape: _WindowConfig,
    anchors: pa.Table,
    contexts: np.ndarray,
    range_bounds: np.ndarray,
) -> Iterator[pa.Table]:
    """Compare individual windows of sorted suffixes, pruning by the longest common prefix with adjacent suffixes."""
    doc_id, start, anchor_offset, n_windows = (
        anchors[name].to_numpy() for name in _ANCHOR_SCHEMA.names
    )
    seeds = _to_byte_strings(contexts[:, shape.slack : shape.slack + shape.seed])
    edge_seeds = np.concatenate((seeds[:1], seeds[-1:]))
    at_boundary = np.isin(
        seeds,
        [
            seed
            for seed in edge_seeds
            if (range_bounds.astype(seeds.dtype) == seed).any()
        ],
    )
    max_prefix_len = np.where(
        at_boundary, shape.window, longest_common_prefix(contexts[:, shape.slack :])
    )
    min_lookback = np.maximum(
        anchor_offset - n_windows + 1, shape.window - max_prefix_len
    )

    span_start = np.zeros_like(start)
    span_end = np.zeros_like(start)
    for lookback in range(shape.slack + 1):
        rows = np.flatnonzero((min_lookback <= lookback) & (lookback <= anchor_offset))
        windows = contexts[rows, shape.slack - lookback : shape.context - lookback]
        order, is_run_start = multikey_quicksort(windows)
        rows = rows[order]
        window_start = start[rows] + anchor_offset[rows] - lookback
        is_duplicate = _has_earlier_document(doc_id[rows], is_run_start)
        # All windows of an anchor overlap, so its matching windows merge into a single span.
        span_start[rows[is_duplicate]] = window_start[is_duplicate]
        np.maximum.at(
            span_end, rows[is_duplicate], window_start[is_duplicate] + shape.window
        )
        unresolved = at_boundary[rows] & ~is_duplicate
        yield _build_match_table(
            doc_id[rows[unresolved]],
            window_start[unresolved],
            window_start[unresolved] + shape.window,
            windows[order[unresolved]],
        )
    matched = span_end > 0
    yield _build_match_table(doc_id[matched], span_start[matched], span_end[matched])


def _has_earlier_document(doc_ids: np.ndarray, is_run_start: np.ndarray) -> np.ndarray:
    return doc_ids > arrays.reduce_over_runs(np.minimum, doc_ids, is_run_start)


def _build_match_table(
    doc_id: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    windows: np.ndarray | None = None,
) -> pa.Table:
    content = (
        pa.nulls(len(doc_id), pa.binary())
        if windows is None
        else arrays.to_binary_array(windows.ravel(), end - start)
    )
    return pa.table(
        {"doc_id": doc_id, "start": start, "end": end, "boundary_window": content}
    )


def _match_across_buckets(matches: DataFrame) -> DataFrame:
    """Return the spans of windows that are the first occurrence in their bucket, but not globally."""
    unresolved = matches.where("boundary_window IS NOT NULL")
    first_occurrences = materialize(
        unresolved.groupBy("boundary_window").agg(F.min("doc_id").alias("first"))
    )
    return (
        unresolved.join(first_occurrences, "boundary_window")
        .where("doc_id > first")
        .select(*_SPAN_COLUMNS)
    )


def _remove_spans(whole_characters: bool, texts: pa.Table, spans: pa.Table) -> pa.Table:
    """Merge a bucket's duplicate spans and remove them from its documents."""
    texts = Texts.of(deserialize_bucket(texts, TEXT_SCHEMA).sort_by("doc_id"))
    spans = deserialize_bucket(
        spans, pa.schema([(name, pa.int64()) for name in ("doc_id", "start", "end")])
    )
    doc_idx, start, end = _merge_spans(texts, spans)
    if whole_characters:
        is_continuation_byte = np.append(texts.data & 0xC0 == 0x80, False)
        for _ in range(3):
            start, end = (
                start + is_continuation_byte[start],
                end - is_continuation_byte[end],
            )
        doc_idx, start, end = (column[start < end] for column in (doc_idx, start, end))

    segment_lengths = np.diff(
        np.column_stack((start, end)).ravel(), prepend=0, append=len(texts.data)
    )
    retained_bytes = texts.data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    n_bytes = np.diff(texts.offsets)
    n_removed = np.bincount(doc_idx, end - start, len(texts)).astype(np.int64)
    doc_spans = pa.StructArray.from_arrays(
        [start - texts.offsets[doc_idx], end - texts.offsets[doc_idx]], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": texts.doc_ids,
            "n_bytes": n_bytes,
            "spans": arrays.to_list_array(
                doc_spans, np.bincount(doc_idx, minlength=len(texts))
            ),
            "kept": arrays.to_binary_array(retained_bytes, n_bytes - n_removed),
        }
    )


def _merge_spans(
    texts: Texts, spans: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping and adjacent spans. Return each result's document index and bounds in ``texts.data``."""
    # Insert a one-byte gap between documents so that spans never merge across them.
    padded_offsets = texts.offsets + np.arange(len(texts) + 1)
    base = padded_offsets[np.searchsorted(texts.doc_ids, spans["doc_id"].to_numpy())]
    start, end = (np.sort(base + spans[name].to_numpy()) for name in ("start", "end"))
    is_run_start = np.ones(len(start) + 1, bool)
    is_run_start[1:-1] = start[1:] > end[:-1]
    start = start[is_run_start[:-1]]
    end = end[is_run_start[1:]]
    doc_idx = np.searchsorted(padded_offsets, start, "right") - 1
    return doc_idx, start - doc_idx, end - doc_idx
