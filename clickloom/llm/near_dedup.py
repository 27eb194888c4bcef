"""Cluster near-duplicate documents using SuperMinHash, LSH banding, exact Jaccard verification and union-find.

Candidate pairs are never materialized, since their number is quadratic in the size of a duplicate cluster.

1. Documents with identical shingle sets are deduplicated, with the smallest id as the representative.
2. Documents whose signatures match in a band share a bucket. Buckets with the same minimum id are
   merged into one *cell*, so a document's text is shuffled to a few cells rather than once per band.
3. Each task verifies a bounded block of a cell against the full shingle sets, and a local union-find
   emits at most one edge per document. Edges from all blocks are then merged into connected components.
4. Cells with multiple blocks still need cross-block comparisons. Pairs within the largest component
   are skipped, as are documents that share too few shingles with other components. This pruning handles
   large duplicate clusters and common boilerplate; the remaining documents are compared in a grid of
   block pairs, so that no edge is lost.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm import arrays, superminhash
from clickloom.llm.arrays import Texts
from clickloom.llm.corpus import select_texts, workspace
from clickloom.llm.expressions import indices
from clickloom.llm.workers import ship_package
from clickloom.operators.bloom import apply_bloom_filter
from clickloom.operators.graph import connected_components
from clickloom.sources.scratch import materialize

_SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, keys array<long>"
_SHINGLE_SET_SCHEMA = "doc_id long, shingles array<long>"
_SIGNATURE_SIZE = 256
_MAX_FALSE_NEGATIVE_RATE = 2e-7
_SHINGLES_PER_WEIGHT_UNIT = 1024
_MAX_MATRIX_CELLS = 1 << 22


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, block_size: int = 512
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``percent`` percent.
    ``component_id`` is the smallest id in the connected component, and that document is kept. Shingles
    are compared by 64-bit hashes. The LSH false negative rate is below one in a million at the
    threshold, and far lower for more similar pairs.

    Null, empty or blank texts have no shingles and no matches. Null and duplicate ids are handled as in
    :func:`~clickloom.llm.corpus.select_texts`, extra columns are ignored, and empty input returns no rows.
    ``block_size`` is the number of short documents verified together; it does not affect recall.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and percent must lie between 1 and 100"
        )
    ship_package(docs.sparkSession)
    texts = select_texts(docs)
    compute_sketches = partial(
        _compute_sketches, shingle_words, *choose_lsh_bands(percent / 100)
    )
    verify_candidates = partial(_verify_candidates, texts, shingle_words, percent)
    with workspace(docs.sparkSession) as persist_result:
        sketches = materialize(texts.mapInArrow(compute_sketches, _SKETCH_SCHEMA))
        exact_duplicates = materialize(
            _filter_shared_keys(sketches.where("n_shingles > 0"), "digest").select(
                "doc_id", "first"
            )
        )
        members = materialize(_build_cell_members(sketches, exact_duplicates))
        block_counts = materialize(
            members.groupBy("cell").agg(
                _count_blocks(F.lit(True), block_size).alias("blocks")
            )
        )
        members = materialize(members.join(block_counts, "cell"))
        edges = verify_candidates(_assign_intra_block_tiles(members)).union(
            exact_duplicates.where("doc_id != first")
        )
        labels = connected_components(materialize(edges)).toDF("doc_id", "label")

        multi_block_members = members.where("blocks > 1")
        if not multi_block_members.isEmpty():
            multi_block_members = _filter_linkable_members(
                _with_component_labels(multi_block_members, labels),
                texts,
                shingle_words,
                percent,
            )
        if not multi_block_members.isEmpty():
            labels = _merge_components(
                labels,
                materialize(
                    verify_candidates(
                        _assign_cross_block_tiles(multi_block_members, block_size)
                    )
                ),
            )

        representatives = materialize(
            labels.groupBy("label").agg(F.min("doc_id").alias("first"))
        )
        labeled_docs = sketches.select("doc_id", "n_shingles").join(
            labels.join(representatives, "label"), "doc_id", "left"
        )
        result = persist_result(
            labeled_docs.select(
                "doc_id",
                "n_shingles",
                F.coalesce("first", "doc_id").alias("component_id"),
            )
        )
    return result.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def choose_lsh_bands(threshold: float) -> tuple[int, int]:
    """Return ``(bands, rows)`` with the most rows per band that meet the false negative target at ``threshold``."""
    for rows in range(16, 0, -1):
        bands = math.ceil(
            math.log(_MAX_FALSE_NEGATIVE_RATE)
            / math.log1p(-min(threshold**rows, 1 - _MAX_FALSE_NEGATIVE_RATE))
        )
        if bands * rows <= _SIGNATURE_SIZE:
            break
    return bands, rows


def _compute_sketches(
    width: int, bands: int, rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts in arrays.iter_text_blocks(batches):
        shingle_sets = superminhash.compute_shingle_sets(texts, width)
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        band_keys = superminhash.compute_band_keys(
            superminhash.compute_signatures(shingle_sets, bands * rows), bands
        )
        digests = pa.array(
            [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets], pa.binary()
        )
        columns = [
            texts.doc_ids,
            sizes,
            digests,
            arrays.to_list_array(band_keys[sizes > 0].ravel(), bands * (sizes > 0)),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_shingles", "digest", "keys"])


def _compute_shingle_batches(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts in arrays.iter_text_blocks(batches):
        shingle_sets = superminhash.compute_shingle_sets(texts, width)
        shingles = arrays.to_list_array(
            np.concatenate(shingle_sets).view(np.int64),
            np.array([len(hashes) for hashes in shingle_sets]),
        )
        yield pa.record_batch({"doc_id": texts.doc_ids, "shingles": shingles})


def _filter_shared_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` occurs in multiple documents, adding the key's minimum ``doc_id`` as ``first``."""
    id_ranges = rows.groupBy(key).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    shared_keys = materialize(id_ranges.where("first < last").drop("last"))
    return apply_bloom_filter(rows, shared_keys, [key]).join(shared_keys, key)


def _build_cell_members(sketches: DataFrame, exact_duplicates: DataFrame) -> DataFrame:
    """Return the members of each ``cell``, weighted by document length (``seats``) for block sizing."""
    deduplicated = sketches.join(
        exact_duplicates.where("doc_id != first"), "doc_id", "left_anti"
    )
    weight = F.ceil(F.col("n_shingles") / _SHINGLES_PER_WEIGHT_UNIT).alias("seats")
    band_keys = deduplicated.select("doc_id", weight, F.explode("keys").alias("key"))
    return (
        _filter_shared_keys(band_keys, "key")
        .select(F.col("first").alias("cell"), "doc_id", "seats")
        .distinct()
    )


def _count_blocks(condition: Column, block_size: int) -> Column:
    return F.ceil(
        F.sum(F.when(condition, F.least("seats", F.lit(block_size))).otherwise(0))
        / block_size
    )


def _assign_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Hash each member to a ``tile``, replicating the cell's first document to all its tiles to connect them."""
    hashed_tile = F.array(F.pmod(F.xxhash64("doc_id", "cell"), "blocks"))
    tiles = F.when(
        F.col("doc_id") == F.col("cell"), indices(F.col("blocks"))
    ).otherwise(hashed_tile)
    return members.select(
        "cell", "doc_id", F.col("doc_id").alias("label"), F.explode(tiles).alias("tile")
    )


def _with_component_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    return materialize(
        rows.join(labels, "doc_id", "left").withColumn(
            "label", F.coalesce("label", "doc_id")
        )
    )


def _filter_linkable_members(
    members: DataFrame, texts: DataFrame, width: int, percent: int
) -> DataFrame:
    """Keep members with at least ``percent`` of their shingles in other components; only these can gain an edge."""
    shingle_sets = apply_bloom_filter(texts, members, ["doc_id"]).mapInArrow(
        partial(_compute_shingle_batches, width), _SHINGLE_SET_SCHEMA
    )
    member_sets = materialize(
        shingle_sets.join(members.select("doc_id", "label").distinct(), "doc_id")
    )
    doc_shingles = member_sets.select(
        "doc_id",
        "label",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shingle_flags = doc_shingles.groupBy("shingle").agg(
        (F.min("label") < F.max("label")).alias("is_shared")
    )
    shared_counts = (
        doc_shingles.join(materialize(shingle_flags.where("is_shared")), "shingle")
        .groupBy("doc_id", "size")
        .count()
    )
    return materialize(
        members.join(
            shared_counts.where(f"100 * count >= {percent}L * size"),
            "doc_id",
            "left_semi",
        )
    )


def _assign_cross_block_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Assign tiles that cover every pair in a cell, except pairs within its largest component (``core``)."""
    component_sizes = members.groupBy("cell", "label").agg(
        F.sum("seats").alias("seats")
    )
    core_labels = materialize(
        component_sizes.groupBy("cell").agg(
            F.max(F.struct("seats", "label"))["label"].alias("core")
        )
    )
    members = materialize(members.join(core_labels, "cell"))
    in_core = F.col("label") == F.col("core")
    block_counts = members.groupBy("cell").agg(
        _count_blocks(~in_core, block_size).alias("outer_blocks"),
        _count_blocks(in_core, block_size).alias("core_blocks"),
    )
    n_outer = F.col("outer_blocks")
    n_core = F.col("core_blocks")
    doc_hash = F.xxhash64("doc_id")
    block = F.when(in_core, n_outer + F.pmod(doc_hash, n_core)).otherwise(
        F.pmod(doc_hash, n_outer)
    )
    paired_blocks = indices(F.when(in_core, n_outer).otherwise(n_outer + n_core))
    tiles = F.transform(
        paired_blocks,
        lambda other: F.least(block, other) * (n_outer + n_core)
        + F.greatest(block, other),
    )
    return members.join(materialize(block_counts), "cell").select(
        "cell", "doc_id", "label", F.explode(tiles).alias("tile")
    )


def _verify_candidates(
    texts: DataFrame, width: int, percent: int, tiles: DataFrame
) -> DataFrame:
    """Return edges between the labels of similar documents in the same tile.

    Texts are shuffled instead of shingle sets because they are smaller.
    """
    grouped = (
        tiles.hint("merge")
        .join(apply_bloom_filter(texts, tiles, ["doc_id"]), "doc_id")
        .groupBy("cell", "tile")
    )
    return grouped.applyInArrow(
        lambda tile: _verify_tile(width, percent, tile), "label long, root long"
    )


def _verify_tile(width: int, percent: int, tile: pa.Table) -> pa.Table:
    shingle_sets = superminhash.compute_shingle_sets(Texts.of(tile), width)
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    intersections = _intersection_sizes(np.concatenate(shingle_sets), sizes)
    left, right = np.nonzero(
        100 * intersections >= percent * (sizes[:, None] + sizes - intersections)
    )
    labels, node_ids = np.unique(tile["label"].to_numpy(), return_inverse=True)
    roots = labels[union_find(len(labels), node_ids[left], node_ids[right])]
    return pa.table({"label": labels[labels != roots], "root": roots[labels != roots]})


def _intersection_sizes(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the pairwise intersection sizes of concatenated sets. Only off-diagonal entries are valid."""
    order = np.argsort(elements, kind="stable")
    is_run_start = arrays.mark_run_starts(elements[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    row_idx = arrays.parent_indices(sizes)[order[is_shared]]
    col_idx = np.cumsum(is_run_start[is_shared]) - 1
    n_columns = np.count_nonzero(is_run_start[is_shared])
    chunk_width = max(1, _MAX_MATRIX_CELLS // len(sizes))
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, n_columns, chunk_width):
        chunk = slice(*np.searchsorted(col_idx, (start, start + chunk_width)))
        incidence = np.zeros(
            (len(sizes), min(chunk_width, n_columns - start)), np.float32
        )
        incidence[row_idx[chunk], col_idx[chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def union_find(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, using vectorized root hooking and path compression."""
    parent = np.arange(n_nodes)
    while (roots_differ := parent[left] != parent[right]).any():
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent


def _merge_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel documents after adding ``edges`` between labels. An unlabeled document's label is its own id."""
    if edges.isEmpty():
        return labels
    label_mapping = connected_components(edges).toDF("label", "merged")
    missing_labels = label_mapping.select(F.col("label").alias("doc_id"), "label").join(
        labels, "doc_id", "left_anti"
    )
    relabeled = labels.unionByName(missing_labels).join(label_mapping, "label", "left")
    return materialize(
        relabeled.select("doc_id", F.coalesce("merged", "label").alias("label"))
    )
