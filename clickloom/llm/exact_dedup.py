"""Exact deduplication using composable polynomial fingerprints.

The fingerprint of bytes ``b`` is the sum of ``b[i] * base**i`` modulo a prime. For a concatenation,
``hash(a + b) = hash(a) + hash(b) * base**len(a)``, so the chunks of a large document can be hashed in
separate tasks, shifted by their byte offsets and summed.
Fingerprints only identify candidate duplicates; each candidate pair is then verified chunk by chunk.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.corpus import select_texts, join_pair_values, workspace
from clickloom.llm.expressions import indices, let
from clickloom.llm.workers import ship_package
from clickloom.operators.bloom import apply_bloom_filter
from clickloom.operators.relational import union_all
from clickloom.sources.scratch import materialize

# (base, prime) pairs. Primes below 2**31 keep all sums within 64 bits.
POLYNOMIALS = ((1_103_515_245, 2_147_483_647), (1_664_525_003, 2_147_483_629))
_MAX_CHUNK_BYTES = 1 << 24


def exact_duplicates(
    docs: DataFrame,
    chunk_bytes: int = 1 << 16,
    polynomials: Sequence[tuple[int, int]] = POLYNOMIALS,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``keep_id``, ``group_size`` and ``kept``.

    Documents with byte-identical text form a group, in which the largest ``doc_id`` is kept.
    Null and empty texts form one group. Null and duplicate ids are handled as in
    :func:`~clickloom.llm.corpus.documents`, other columns are ignored, and empty input returns no rows.
    The result does not depend on ``chunk_bytes`` or ``polynomials``.
    """
    if not 0 < chunk_bytes <= _MAX_CHUNK_BYTES:
        raise ValueError(f"chunk_bytes must lie between 1 and {_MAX_CHUNK_BYTES}")
    texts = select_texts(docs)
    with workspace(docs.sparkSession) as persist_result:
        unresolved, confirmed = (
            materialize(compute_fingerprints(texts, chunk_bytes, polynomials)),
            [],
        )
        # Documents remain unresolved only after a hash collision; regroup them in the next iteration.
        while not confirmed or not unresolved.isEmpty():
            candidates = materialize(_find_candidate_duplicates(unresolved))
            unresolved = materialize(
                _find_false_positives(candidates, texts, chunk_bytes)
            )
            confirmed.append(candidates.join(unresolved, "doc_id", "left_anti"))
        duplicates = union_all(confirmed).select(
            "doc_id", F.col("other_id").alias("keep_id")
        )
        sizes = materialize(
            duplicates.groupBy("keep_id").agg((F.count("*") + 1).alias("group_size"))
        )
        grouped = persist_result(
            duplicates.join(sizes, "keep_id").unionByName(
                sizes.withColumn("doc_id", F.col("keep_id"))
            )
        )
    keep_id = F.coalesce("keep_id", "doc_id")
    return texts.join(grouped, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
    )


def compute_fingerprints(
    texts: DataFrame, chunk_bytes: int, polynomials: Sequence[tuple[int, int]]
) -> DataFrame:
    """Compute the ``fingerprint`` of each non-null text: its byte length and one hash per polynomial."""
    ship_package(texts.sparkSession)
    hash_columns = [f"hash_{i}" for i in range(len(polynomials))]
    schema = ", ".join(f"{name} long" for name in ("doc_id", "n_bytes", *hash_columns))
    hash_chunks = partial(_compute_shifted_hashes, chunk_bytes, polynomials)
    is_long = F.octet_length("text") > chunk_bytes

    short_doc_hashes = _split_into_chunks(
        texts.where(~is_long), chunk_bytes
    ).mapInArrow(hash_chunks, schema)
    chunk_hashes = (
        _split_into_chunks(texts.where(is_long), chunk_bytes)
        .repartition("doc_id", "place")
        .mapInArrow(hash_chunks, schema)
    )
    hash_sums = (
        (F.sum(name) % prime).alias(name)
        for name, (_, prime) in zip(hash_columns, polynomials)
    )
    long_doc_hashes = chunk_hashes.groupBy("doc_id").agg(
        F.sum("n_bytes").alias("n_bytes"), *hash_sums
    )
    return short_doc_hashes.unionByName(long_doc_hashes).select(
        "doc_id", F.struct("n_bytes", *hash_columns).alias("fingerprint")
    )


def _split_into_chunks(texts: DataFrame, size: int) -> DataFrame:
    """Split each text into indexed byte chunks. An empty text produces one empty chunk."""
    n_chunks = F.greatest(F.ceil(F.octet_length("text") / size), F.lit(1))
    chunks = let(
        F.col("text").cast("binary"),
        lambda text_bytes: F.transform(
            indices(n_chunks), lambda i: F.substring(text_bytes, i * size + 1, size)
        ),
    )
    return texts.select("doc_id", F.posexplode(chunks).alias("place", "chunk"))


def _compute_shifted_hashes(
    size: int, polynomials: Sequence[tuple[int, int]], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    powers = [_modular_powers(base, prime, size) for base, prime in polynomials]
    for batch in batches:
        chunks = [
            np.frombuffer(chunk.as_buffer(), np.uint8) for chunk in batch["chunk"]
        ]
        chunk_indices = batch["place"].to_pylist()
        columns = {
            "doc_id": batch["doc_id"],
            "n_bytes": pa.array(map(len, chunks), pa.int64()),
        }
        for i, (base, prime) in enumerate(polynomials):
            hashes = (int(chunk @ powers[i][: len(chunk)]) for chunk in chunks)
            shifted = (
                value * pow(base, index * size, prime) % prime
                for value, index in zip(hashes, chunk_indices)
            )
            columns[f"hash_{i}"] = pa.array(shifted, pa.int64())
        yield pa.record_batch(columns)


def _modular_powers(base: int, prime: int, min_count: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    while len(powers) < min_count:
        powers = np.concatenate(
            (powers, powers * pow(base, len(powers), prime) % prime)
        )
    return powers


def _find_candidate_duplicates(fingerprints: DataFrame) -> DataFrame:
    """Pair each document with the largest id sharing its fingerprint (``other_id``), excluding self-pairs."""
    groups = fingerprints.groupBy("fingerprint").agg(
        F.max("doc_id").alias("other_id"), F.count("*").alias("size")
    )
    duplicate_groups = materialize(groups.where("size > 1").drop("size"))
    return fingerprints.join(duplicate_groups, "fingerprint").where(
        F.col("doc_id") != F.col("other_id")
    )


def _find_false_positives(
    candidates: DataFrame, texts: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Return candidates that differ from their paired document in any chunk. No row holds more than two chunks."""
    candidate_ids = candidates.select(
        F.explode(F.array("doc_id", "other_id")).alias("doc_id")
    )
    chunks = materialize(
        _split_into_chunks(
            apply_bloom_filter(texts, candidate_ids, ["doc_id"]), chunk_bytes
        )
    )
    chunk_pairs = join_pair_values(candidates, chunks, "chunk", ["place"])
    return (
        chunk_pairs.where(F.col("chunk") != F.col("other_chunk"))
        .select("doc_id", "fingerprint")
        .distinct()
    )
