"""Pack documents into fixed-length training sequences, splitting only those that are too long.

The whole corpus is treated as one bin-packing problem. Spark computes a histogram of piece lengths,
:mod:`~clickloom.llm.bin_packing` builds a plan from its at most ``capacity`` entries, and each piece is
assigned a slot in the plan by its rank among pieces of the same length.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickloom.llm import arrays, byte_bpe
from clickloom.llm.bin_packing import Bins, plan_bins
from clickloom.llm.corpus import select_texts, workspace
from clickloom.llm.workers import broadcast_vocabulary, ship_package

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048

_BLOCK_BYTES = 1 << 21
_SHARDS_PER_PARTITION = 4


def tokenize_and_split(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces of ``capacity`` tokens.

    The first piece may be shorter. Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in
    the document), ``length`` and the token ``ids`` as little-endian unsigned 32-bit integers. A null or
    empty text produces one piece containing only ``end_id``. Null and duplicate document ids are handled as
    in :func:`~clickloom.llm.corpus.select_texts`, extra columns are ignored, and empty input returns no rows.
    """
    ship_package(docs.sparkSession)
    tokenizer = broadcast_vocabulary(
        docs.sparkSession, tokenizer_path, DEFAULT_TOKENIZER
    )
    tokenize = partial(_tokenize_batches, tokenizer, capacity, end_id)
    return select_texts(docs).mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, both zero-based with no gaps.

    ``pieces`` must have one row per ``doc_id`` and ``piece``, with a ``length`` from 1 to ``capacity``;
    any other length is an error. Extra columns are passed through, and existing ``sequence_id`` and
    ``offset`` columns are replaced. Pieces of equal length are ordered deterministically by their keys.
    """
    spark = pieces.sparkSession
    with workspace(spark) as persist_result:
        pieces = persist_result(pieces.drop("sequence_id", "offset"))
    length_counts = dict(
        pieces.groupBy(F.least(F.greatest("length", F.lit(0)), F.lit(capacity + 1)))
        .count()
        .collect()
    )
    slots = _create_broadcast_df(
        spark,
        _iter_slot_assignments(plan_bins(length_counts, capacity)),
        "length first_rank end_rank sequence offset times",
    )

    relative_rank = F.col("rank") - F.col("first_rank")
    assigned = (
        _rank_pieces_within_length(pieces, length_counts)
        .join(slots, "length")
        .where((relative_rank >= 0) & (F.col("rank") < F.col("end_rank")))
    )
    return assigned.select(
        "row.*",
        (
            F.col("sequence") + F.call_function("div", relative_rank, F.col("times"))
        ).alias("sequence_id"),
        (F.col("offset") + relative_rank % F.col("times") * F.col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _tokenize_batches(
    tokenizer: Broadcast, capacity: int, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts in arrays.iter_text_blocks(batches, _BLOCK_BYTES):
        encoded = byte_bpe.encoder(tokenizer.value).encode(texts)
        offsets = encoded.offsets.to_numpy()
        token_ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id)
        doc_lengths = np.diff(offsets).astype(np.int64) + 1
        piece_counts = (doc_lengths + capacity - 1) // capacity
        piece_idx = arrays.concat_ranges(0, piece_counts)
        doc_idx = arrays.parent_indices(piece_counts)
        end = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
        start = np.maximum(end - capacity, 0)
        columns = (
            texts.doc_ids[doc_idx],
            piece_idx.astype(np.int32),
            start,
            end - start,
            arrays.to_binary_array(token_ids, end - start),
        )
        yield pa.record_batch(
            list(columns), ["doc_id", "piece", "start", "length", "ids"]
        )


def _iter_slot_assignments(plan: list[Bins]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range, first sequence, offset and pieces per bin for each length in each group of bins."""
    next_rank, sequence_id = Counter(), 0
    for bins in plan:
        offset = 0
        for length, pieces_per_bin in bins.content:
            yield length, next_rank[length], next_rank[
                length
            ] + pieces_per_bin * bins.count, sequence_id, offset, pieces_per_bin
            next_rank[length] += pieces_per_bin * bins.count
            offset += pieces_per_bin * length
        sequence_id += bins.count


def _rank_pieces_within_length(
    pieces: DataFrame, length_counts: dict[int, int]
) -> DataFrame:
    """Return each piece as a ``row`` struct with its ``length`` and zero-based ``rank`` within that length.

    To avoid skew, lengths with a large share of the pieces or tokens are ranked in shards. The shard count
    is at most the number of lengths plus a few per partition, so the starting ranks can be broadcast.
    """
    spark = pieces.sparkSession
    shard_counts = _shard_counts(
        length_counts,
        _SHARDS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    sharded = (
        pieces.select("length", F.struct("*").alias("row"))
        .join(_create_broadcast_df(spark, shard_counts, "length shard"), "length")
        .withColumn("shard", F.pmod(F.xxhash64("row.doc_id", "row.piece"), "shard"))
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - F.col("count")
    shard_offsets = (
        sharded.groupBy("length", "shard")
        .count()
        .select("length", "shard", rank_offset.alias("before"))
    )
    rank_in_shard = F.row_number().over(
        Window.partitionBy("length", "shard").orderBy("row.doc_id", "row.piece")
    )
    return sharded.join(F.broadcast(shard_offsets), ["length", "shard"]).withColumn(
        "rank", F.col("before") + rank_in_shard - 1
    )


def _shard_counts(
    length_counts: dict[int, int], target_shards: int
) -> Iterator[tuple[int, int]]:
    """Yield each length with a shard count that limits shards to ``1 / target_shards`` of all pieces and tokens."""
    total_pieces = sum(length_counts.values())
    total_tokens = sum(length * count for length, count in length_counts.items())
    for length, count in length_counts.items():
        yield length, math.ceil(
            target_shards * max(count / total_pieces, length * count / total_tokens)
        )


def _create_broadcast_df(
    spark: SparkSession, rows: Iterable[tuple[int, ...]], column_names: str
) -> DataFrame:
    columns = np.array(list(rows), np.int64).reshape(-1, len(column_names.split())).T
    return F.broadcast(
        spark.createDataFrame(pa.table(list(columns), column_names.split()))
    )
