"""Encode and decode with a SentencePiece model, tokenizing each distinct word in the corpus once.

SentencePiece replaces whitespace with a boundary marker, and in most models no piece extends from a
word into the following marker. A text can therefore be split into *chunks* (a word and its leading
markers) that are tokenized independently.

1. Group documents into buckets and deduplicate the chunks within each bucket, so that a frequent word
   is shuffled only once per bucket.
2. Hash-partition the chunks, deduplicate them globally, and tokenize each one once.
3. Shuffle the token ids back to the source buckets and reassemble the documents by chunk position.
"""

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from clickloom.llm import arrays
from clickloom.llm.arrays import Chunks, Texts
from clickloom.llm.corpus import select_texts, total_bytes
from clickloom.llm.parcels import (
    PAYLOAD_SCHEMA,
    TEXT_SCHEMA,
    Buckets,
    deserialize_bucket,
)
from clickloom.llm.workers import broadcast_vocabulary, ship_package

DEFAULT_MODEL = "piece_bpe_32k.model"
WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_REQUEST_SCHEMA = pa.schema(
    [("chunk", pa.large_binary()), ("sender", pa.int32()), ("number", pa.int32())]
)
_RESPONSE_SCHEMA = pa.schema([("number", pa.int32()), ("ids", _TOKEN_IDS_TYPE)])
_CHUNKS_PER_BATCH = 1 << 14
_ROWS_PER_BATCH = 512


def encode(
    docs: DataFrame,
    model_path: str | None = None,
    round_trip: bool = False,
    bucket_bytes: int = 1 << 24,
) -> DataFrame:
    """Return each document's ``doc_id`` and token ``ids``, matching SentencePiece without BOS and EOS ids.

    ``round_trip`` adds the decoded ``text``, avoiding the extra Python worker that :func:`decode` needs.
    Null and empty texts produce no tokens. Null and duplicate document ids are handled as in
    :func:`~clickloom.llm.corpus.select_texts`, other columns are ignored, and empty input returns no rows.
    Each task processes about ``bucket_bytes`` of text, or one document if that is larger. Models whose
    pieces can span words, or that do not prefix the first word with a marker, are rejected.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    ship_package(spark)
    model = broadcast_vocabulary(spark, model_path, DEFAULT_MODEL)
    _validate_word_boundaries(_load_processor(model.value))
    buckets = Buckets.for_bytes(spark, total_bytes(texts), bucket_bytes)

    normalized = buckets.deal(texts, partial(_normalize_texts, model, buckets))
    requests = buckets.grouped(
        normalized.applyInArrow(
            lambda payloads: _build_chunk_requests(buckets, payloads), PAYLOAD_SCHEMA
        )
    )
    responses = buckets.grouped(
        requests.applyInArrow(
            lambda payloads: _tokenize_chunks(model, buckets, payloads), PAYLOAD_SCHEMA
        )
    )

    def build_output(text_payloads: pa.Table, response_payloads: pa.Table) -> pa.Table:
        rows = _assemble_token_ids(text_payloads, response_payloads)
        rows = (
            rows.append_column("text", _decode_ids(model, rows["ids"]))
            if round_trip
            else rows
        )
        return pa.Table.from_batches(rows.to_batches(_ROWS_PER_BATCH))

    return normalized.cogroup(responses).applyInArrow(
        build_output, "doc_id long, ids array<int>" + ", text string" * round_trip
    )


def decode(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, replacing any existing one. A null list decodes to an empty string."""
    ship_package(encoded.sparkSession)
    model = broadcast_vocabulary(encoded.sparkSession, model_path, DEFAULT_MODEL)

    @F.arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return _decode_ids(model, ids)

    return encoded.withColumn("text", decode_udf("ids"))


@lru_cache(maxsize=2)
def _load_processor(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def _decode_ids(model: Broadcast, ids: pa.Array | pa.ChunkedArray) -> pa.Array:
    processor = _load_processor(model.value)
    rows = (
        row.values.drop_null().to_numpy().tolist() if row.is_valid else []
        for row in ids
    )
    return pa.array([processor.decode(row) if row else "" for row in rows], pa.string())


def _validate_word_boundaries(processor: SentencePieceProcessor) -> None:
    if processor.normalize("a b") != f"{WORD_BOUNDARY_MARKER}a{WORD_BOUNDARY_MARKER}b":
        raise ValueError("the model must put a marker in front of every word")
    for piece in processor.id_to_piece(list(range(processor.get_piece_size()))):
        if re.search(f"[^{WORD_BOUNDARY_MARKER}]{WORD_BOUNDARY_MARKER}", piece):
            raise ValueError(f"the piece {piece!r} spans two words")


def _normalize_texts(
    model: Broadcast, buckets: Buckets, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.Table]:
    """Apply the model's text normalization and replace each boundary marker with a space."""
    normalize = _load_processor(model.value).normalize
    for batch in batches:
        for rows in pa.table(batch).to_batches(_ROWS_PER_BATCH):
            normalized = [
                normalize(text).replace(WORD_BOUNDARY_MARKER, " ").encode()
                for text in rows["text"].to_pylist()
            ]
            yield buckets.by_document(
                pa.table([rows["doc_id"], normalized], TEXT_SCHEMA)
            )


def _split_into_chunks(payloads: pa.Table) -> tuple[np.ndarray, Chunks]:
    texts = Texts.of(deserialize_bucket(payloads, TEXT_SCHEMA))
    is_marker = texts.data == ord(" ")
    return texts.doc_ids, texts.cut(is_marker & arrays.mark_run_starts(is_marker))


def _build_chunk_requests(buckets: Buckets, payloads: pa.Table) -> pa.Table:
    """Build one request per distinct chunk. Sorting keeps the numbering stable across retries and compresses well."""
    distinct = _split_into_chunks(payloads)[1].distinct.sort()
    chunk_indices = np.arange(len(distinct), dtype=np.int32)
    data, offsets = arrays.flatten_strings(distinct)
    bucket = buckets.of(arrays.hash_spans(data, offsets[:-1], np.diff(offsets)))
    requests = pa.table(
        [
            distinct,
            np.full_like(chunk_indices, payloads["bucket"][0].as_py()),
            chunk_indices,
        ],
        _REQUEST_SCHEMA,
    )
    return buckets.pack(requests.append_column("bucket", [bucket]))


def _tokenize_chunks(
    model: Broadcast, buckets: Buckets, payloads: pa.Table
) -> pa.Table:
    """Tokenize the distinct chunks in one hash partition and route the ids to each requesting bucket."""
    processor = _load_processor(model.value)
    requests = deserialize_bucket(payloads, _REQUEST_SCHEMA)
    dict_encoded = requests["chunk"].combine_chunks().dictionary_encode()
    marker_only_ids = [processor.piece_to_id(WORD_BOUNDARY_MARKER)]
    id_batches = []
    for batch_start in range(0, len(dict_encoded.dictionary), _CHUNKS_PER_BATCH):
        # Strip the first marker because SentencePiece adds it back, unless the input is empty.
        words = [
            chunk[1:]
            for chunk in dict_encoded.dictionary.slice(
                batch_start, _CHUNKS_PER_BATCH
            ).to_pylist()
        ]
        id_batches.append(
            pa.array(
                [
                    ids or marker_only_ids
                    for ids in processor.encode(words, num_threads=1)
                ],
                _TOKEN_IDS_TYPE,
            )
        )
    ids = pa.concat_arrays(id_batches).take(dict_encoded.indices)
    return buckets.pack(
        pa.table(
            {"number": requests["number"], "ids": ids, "bucket": requests["sender"]}
        )
    )


def _assemble_token_ids(
    text_payloads: pa.Table, response_payloads: pa.Table
) -> pa.Table:
    doc_ids, chunks = _split_into_chunks(text_payloads)
    ids_by_chunk_rank = (
        deserialize_bucket(response_payloads, _RESPONSE_SCHEMA)
        .sort_by("number")["ids"]
        .combine_chunks()
    )
    ids = chunks.spell(ids_by_chunk_rank.take(pc.rank(chunks.distinct).to_numpy() - 1))
    return pa.table({"doc_id": doc_ids, "ids": ids})
