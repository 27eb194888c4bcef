"""Tokenize blocks of text with a ``tokenizers`` file, caching token IDs to avoid re-encoding repeated words."""

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from clickloom.llm.arrays import Texts

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_MAX_CACHE_BYTES = 20 << 20
_CHUNKS_PER_BATCH = 1 << 12


class Encoder:
    """Caching encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)`` with no truncation or padding.

    A plain byte-level tokenizer never merges across word boundaries, so texts are split there and each
    chunk's token IDs are stored in a size-bounded cache. Other tokenizers encode whole documents.
    """

    def __init__(self, definition: bytes):
        # Spark already runs one task per core, so disable the tokenizer's own thread pool.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _preserves_word_boundaries(json.loads(definition))
        self._known = pa.record_batch(
            {
                "chunk": pa.array([], pa.large_binary()),
                "ids": pa.array([], _TOKEN_IDS_TYPE),
            }
        )

    def encode(self, texts: Texts) -> pa.ListArray:
        chunks = texts.cut(
            _mark_word_boundaries(texts.data)
            if self._by_word
            else np.zeros(len(texts.data), bool)
        )
        # Build the hash table on the block's distinct chunks rather than on the much larger cache.
        chunk_indices = (
            pc.index_in(self._known["chunk"], chunks.distinct).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(chunks.distinct), -1)
        cache_indices[chunk_indices[chunk_indices >= 0]] = np.flatnonzero(
            chunk_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        cache = pa.concat_batches(
            [self._known, *self._encoded(chunks.distinct.take(cache_misses))]
        )
        # Frequent words tend to be cached early, so evict the newest entries first.
        max_entries = len(cache) * _MAX_CACHE_BYTES // max(cache.nbytes, 1)
        self._known = (
            cache if max_entries >= len(cache) else cache.slice(0, max_entries * 3 // 4)
        )
        return chunks.spell(cache["ids"].take(cache_indices))

    def _encoded(self, chunks: pa.Array) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            batch = chunks.slice(start, _CHUNKS_PER_BATCH)
            words = (
                batch.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                words, add_special_tokens=False
            )
            yield pa.record_batch(
                {
                    "chunk": batch,
                    "ids": pa.array(
                        [encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE
                    ),
                }
            )


@lru_cache(maxsize=1)
def encoder(definition: bytes) -> Encoder:
    """Return this worker process's shared encoder, so its cache is reused across tasks."""
    return Encoder(definition)


def _preserves_word_boundaries(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    boundary_sensitive = (
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & set(" \n.,")
        for token in definition.get("added_tokens", ())
    )
    return (
        is_plain_byte_level
        and not definition.get("normalizer")
        and not any(boundary_sensitive)
    )


def _mark_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes before which the byte-level pre-tokenizer splits regardless of context.

    These are a period or comma after an ASCII letter, a space or line feed after a visible
    character, and a visible character after such a line feed.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    # Two-byte UTF-8 characters at or above U+00C0 are never whitespace.
    ends_visible = is_visible | _shift_right((data >= 0xC3) & (data <= 0xDF))
    is_letter = (data | 0x20) - ord("a") < 26
    is_line_end = (data == ord("\n")) & _shift_right(ends_visible)
    is_punct = ((data == ord(".")) | (data == ord(","))) & _shift_right(is_letter)
    return (
        is_punct
        | is_line_end
        | (data == ord(" ")) & _shift_right(ends_visible)
        | is_visible & _shift_right(is_line_end)
    )


def _shift_right(mask: np.ndarray) -> np.ndarray:
    return np.concatenate(([False], mask))[:-1]
