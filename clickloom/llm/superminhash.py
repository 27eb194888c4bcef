"""Compute shingle sets and SuperMinHash signatures (Ertl, 2017), one block of documents at a time."""

import numpy as np

from clickloom.llm import arrays
from clickloom.llm.arrays import Texts

_ELEMENTS_PER_BATCH = 1 << 16
_UNSET = np.iinfo(np.int64).max


def compute_shingle_sets(texts: Texts, width: int) -> list[np.ndarray]:
    """Return each document's distinct shingles of ``width`` words as sorted 64-bit hashes.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. A document shorter than
    ``width`` words produces a single shingle of all its words, or none if it has no words.
    """
    data = texts.data
    starts, lengths, n_words = texts.words((data != 0x20) & (data - 0x09 > 4))
    word_hashes = arrays.hash_spans(
        data | (data - ord("A") < 26).view(np.uint8) << 5, starts, lengths
    )

    # Zero padding completes a short document's only shingle and prevents shingles from crossing documents.
    doc_offsets = arrays.counts_to_offsets(n_words + width)
    padded = np.zeros(doc_offsets[-1] + width, np.uint64)
    padded[arrays.concat_ranges(doc_offsets[:-1], n_words)] = word_hashes
    shingles = np.zeros(doc_offsets[-1], np.uint64)
    for offset in range(width):
        shingles = (shingles ^ shingles >> 29) * arrays.GOLDEN_RATIO_64 + padded[
            offset : offset + len(shingles)
        ]
    counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    sorted_shingles = (
        np.sort(shingles[start : start + count])
        for start, count in zip(doc_offsets.tolist(), counts.tolist())
    )
    return [hashes[arrays.mark_run_starts(hashes)] for hashes in sorted_shingles]


def compute_signatures(sets: list[np.ndarray], size: int) -> np.ndarray:
    """Return a ``size``-slot signature per set. Two sets match in a slot with probability equal to their Jaccard similarity.

    Each element generates its own permutation of the slots. Its candidate value for the slot at rank ``j``
    is ``j`` plus a random fraction, and each slot keeps the minimum. An element that is the minimum in one
    slot is unlikely to be the minimum in another, which gives lower variance than independent hashes.
    """
    signatures = np.full((len(sets), size), _UNSET)
    elements = np.concatenate(sets)
    set_idx = arrays.parent_indices(np.array([len(hashes) for hashes in sets]))
    for batch_start in range(0, len(elements), _ELEMENTS_PER_BATCH):
        batch = slice(batch_start, batch_start + _ELEMENTS_PER_BATCH)
        rows = set_idx[batch]
        _update_signatures(
            signatures[rows[0] : rows[-1] + 1], elements[batch], rows - rows[0]
        )
    return signatures


def _update_signatures(
    signatures: np.ndarray, elements: np.ndarray, set_idx: np.ndarray
) -> None:
    """Update signatures in place with vectorized Fisher-Yates shuffles. Values pack the rank above a 32-bit fraction."""
    size = signatures.shape[1]
    permutations = np.tile(
        np.arange(size, dtype=np.min_scalar_type(size - 1)), len(elements)
    )
    base = np.arange(len(elements)) * size
    for rank in range(size):
        elements = arrays.mix64(elements)
        swap_idx = (
            base
            + rank
            + ((elements >> 32) * np.uint64(size - rank) >> 32).view(np.int64)
        )
        slot = permutations[swap_idx]
        permutations[swap_idx] = permutations[base + rank]
        np.minimum.at(
            signatures.reshape(-1),
            set_idx * size + slot,
            (elements & 0xFFFFFFFF).view(np.int64) | rank << 32,
        )
        # Early stopping: a signature is final once all its slots are at or below the current rank.
        active = np.flatnonzero((signatures.max(axis=1) >> 32 > rank)[set_idx])
        if not len(active):
            return
        if len(active) < len(set_idx):
            elements = elements[active]
            set_idx = set_idx[active]
            base = base[active]


def compute_band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Return a 64-bit key for each LSH band of each signature. Bands are hashed independently."""
    slot_salts = (
        np.arange(signatures.shape[1], dtype=np.uint64) * arrays.GOLDEN_RATIO_64
    )
    mixed = arrays.mix64(signatures.view(np.uint64) + slot_salts)
    return mixed.reshape(len(signatures), bands, -1).sum(axis=2).view(np.int64)
