"""Sort byte strings within a single task using multikey quicksort (Bentley and Sedgewick, 1997)."""

import numpy as np

from clickloom.llm.arrays import counts_to_offsets, concat_ranges


def multikey_quicksort(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort a byte matrix's rows, and a mask marking the start of each run of equal rows.

    Each range is partitioned three ways on one symbol of a pivot. Only the equal partition advances to
    the next symbol, so common prefixes are never rescanned. A symbol is eight bytes, and all ranges are
    partitioned in one vectorized step.
    """
    n_rows = len(strings)
    n_symbols = (strings.shape[1] + 7) // 8
    padded = np.zeros((n_rows, 8 * n_symbols), np.uint8)
    padded[:, : strings.shape[1]] = strings
    symbols = padded.view("<u8").byteswap(inplace=True).ravel()

    order = np.arange(n_rows)
    is_run_start = np.zeros(n_rows + 1, bool)
    is_run_start[0] = True
    rng = np.random.default_rng(0)
    start, size, depth = np.array([[0], [n_rows], [0]])
    while (unsorted := (size > 1) & (depth < n_symbols)).any():
        start = start[unsorted]
        size = size[unsorted]
        depth = depth[unsorted]
        rows = order[concat_ranges(start, size)]
        range_offsets = counts_to_offsets(size)[:-1]
        current = symbols[rows * n_symbols + np.repeat(depth, size)]
        pivot = np.repeat(current[range_offsets + rng.integers(size)], size)
        partitions = []
        for mask, depth_step in (
            (current < pivot, 0),
            (current == pivot, 1),
            (current > pivot, 0),
        ):
            partition_size = np.add.reduceat(mask, range_offsets, dtype=np.int64)
            order[concat_ranges(start, partition_size)] = rows.compress(mask)
            is_run_start[start] = True
            partitions.append((start, partition_size, depth + depth_step))
            start = start + partition_size
        start, size, depth = map(np.concatenate, zip(*partitions))
    return order, is_run_start[:n_rows]


def longest_common_prefix(strings: np.ndarray) -> np.ndarray:
    """Return the length of the longest prefix each row shares with any other row. The rows must be sorted."""
    differs = np.ones((len(strings) + 1, strings.shape[1] + 1), bool)
    differs[1:-1, :-1] = strings[1:] != strings[:-1]
    adjacent_lcp = differs.argmax(axis=1)
    return np.maximum(adjacent_lcp[:-1], adjacent_lcp[1:])
