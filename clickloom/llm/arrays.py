"""Flat NumPy representations of text for vectorized processing of document blocks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """Concatenated documents. The UTF-8 bytes of document ``i`` are ``data[offsets[i]:offsets[i + 1]]``."""

    doc_ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch) -> "Texts":
        return cls(batch["doc_id"].to_numpy(), *flatten_strings(batch["text"]))

    def __len__(self) -> int:
        return len(self.doc_ids)

    def words(self, word_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and length of each run of bytes set in ``word_mask``, and the run count per document."""
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = word_mask[:-1] & word_mask[1:]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        ends = np.flatnonzero(word_mask & ~continues_word[1:])
        return starts, ends + 1 - starts, np.diff(np.searchsorted(starts, self.offsets))

    def cut(self, split_mask: np.ndarray) -> "Chunks":
        """Split the documents before each byte set in ``split_mask`` and dictionary-encode the chunks."""
        is_boundary = np.append(split_mask, True)
        is_boundary[self.offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(self.data)]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(chunk_offsets) - 1, buffers
        ).dictionary_encode()
        return Chunks(
            encoded.dictionary,
            encoded.indices,
            np.searchsorted(chunk_offsets, self.offsets),
        )


@dataclass(frozen=True)
class Chunks:
    """Documents as dictionary-encoded chunks.

    ``numbers[offsets[i]:offsets[i + 1]]`` holds the indices into ``distinct`` for document ``i``.
    """

    distinct: pa.Array
    numbers: pa.Array
    offsets: np.ndarray

    def spell(self, token_ids: pa.ListArray) -> pa.ListArray:
        """Assemble each document's token IDs from the token IDs of the distinct chunks."""
        gathered = token_ids.take(self.numbers)
        return pa.ListArray.from_arrays(
            gathered.offsets.take(self.offsets), gathered.values
        )


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_size: int = 1 << 20, max_rows: int = 4096
) -> Iterator[Texts]:
    """Yield whole documents in blocks of about ``block_size`` bytes to bound the size of derived arrays."""
    for batch in batches:
        if not batch.num_rows:
            continue
        block_ids = (
            flatten_strings(batch["text"])[1][:-1] // block_size
            + np.arange(batch.num_rows) // max_rows
        )
        starts = np.flatnonzero(mark_run_starts(block_ids))
        for start, count in zip(starts, np.diff(starts, append=batch.num_rows)):
            yield Texts.of(batch.slice(start, count))
        release_memory()


def release_memory() -> None:
    """Release unused Arrow pool memory, which NumPy cannot reuse and which accumulates in long-lived workers."""
    pa.default_memory_pool().release_unused()


def flatten_strings(
    strings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of an array of non-null strings."""
    strings = strings.cast(pa.large_binary())
    strings = (
        strings.combine_chunks() if isinstance(strings, pa.ChunkedArray) else strings
    )
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer or bytes(8), np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a flattened array, given the segment lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ``values`` present in ``sorted_values``, using binary search."""
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def reduce_over_runs(
    reduction: np.ufunc, values: np.ndarray, is_run_start: np.ndarray
) -> np.ndarray:
    """Apply ``reduction`` to each run and repeat the result for every element in that run."""
    starts = np.flatnonzero(is_run_start)
    return np.repeat(
        reduction.reduceat(values, starts), np.diff(starts, append=len(values))
    )


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), pa.array(values)
    )


def to_binary_array(values: np.ndarray, counts: np.ndarray) -> pa.BinaryArray:
    """Pack each segment of ``counts[i]`` values into one binary value, which Spark treats as opaque bytes."""
    offsets = pa.array(counts_to_offsets(counts) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.view(np.uint64) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each offset as a little-endian integer, zero-padding at the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash for each span of ``data``. Spans must be non-empty."""
    block_counts = (lengths + 7) // 8
    block_offsets = 8 * concat_ranges(0, block_counts)
    blocks = sliding_uint64(data)[np.repeat(starts, block_counts) + block_offsets]
    remaining = np.repeat(lengths, block_counts) - block_offsets
    blocks &= LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    return np.add.reduceat(
        mix64(blocks + remaining.view(np.uint64) * GOLDEN_RATIO_64),
        counts_to_offsets(block_counts)[:-1],
    )
