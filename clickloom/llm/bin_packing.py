"""Compute a bin-packing plan from a histogram of item lengths.

Items of equal length are interchangeable, so bins with identical contents are planned as a group. The
running time and plan size depend only on the bin capacity, not on the number of items.
"""

from bisect import bisect_left, insort
from typing import NamedTuple

import numpy as np


class Bins(NamedTuple):
    """A group of ``count`` identical bins.

    ``content`` lists each bin's ``(length, quantity)`` pairs, and ``room`` is its residual capacity.
    """

    room: int
    content: tuple[tuple[int, int], ...]
    count: int

    def plus(self, length: int, quantity: int, num_bins: int) -> "Bins":
        """Return ``num_bins`` of these bins with ``quantity`` items of the given length added to each."""
        return Bins(
            self.room - length * quantity, (*self.content, (length, quantity)), num_bins
        )


def plan_bins(counts: dict[int, int], capacity: int) -> list[Bins]:
    """Pack ``counts[length]`` items of each length using dominance reduction, then best-fit decreasing."""
    if not all(0 < length <= capacity for length in counts):
        raise ValueError(f"every length must lie between 1 and {capacity}")
    histogram = np.zeros(capacity + 1, np.int64)
    histogram[list(counts)] = list(counts.values())
    fixed_bins, remaining = reduce_by_dominance(histogram)
    return fixed_bins + best_fit_decreasing(remaining)


def reduce_by_dominance(histogram: np.ndarray) -> tuple[list[Bins], np.ndarray]:
    """Apply the Martello and Toth (1990) reduction, returning bins of an optimal packing and the remaining histogram.

    ``histogram[length]`` is the item count for each length up to the capacity. Bin A dominates bin B if
    B's items can be partitioned into subsets, each no longer in total than a distinct item of A.
    A bin that dominates every other feasible bin for an item can be fixed in the solution. It stays
    dominant as items are removed, so it is repeated as many times as the remaining counts allow.
    """
    histogram, capacity, fixed_bins = histogram.copy(), len(histogram) - 1, []
    for length in reversed(np.flatnonzero(histogram).tolist()):
        while histogram[length] and (items := _find_dominant_bin(histogram, length)):
            lengths, quantities = np.unique(items, return_counts=True)
            num_bins = int((histogram[lengths] // quantities).min())
            histogram[lengths] -= num_bins * quantities
            fixed_bins.append(
                Bins(
                    capacity - int(sum(items)),
                    tuple(zip(lengths.tolist(), quantities.tolist()))[::-1],
                    num_bins,
                )
            )
    return fixed_bins, histogram


def _find_dominant_bin(histogram: np.ndarray, length: int) -> tuple[int, ...]:
    """Return up to three item lengths forming a dominant bin for an item of ``length``, or ``()`` if none is found."""
    residual = len(histogram) - 1 - length
    feasible_lengths = np.arange(residual + 1)
    candidates = np.repeat(
        feasible_lengths,
        np.minimum(histogram[: residual + 1] - (feasible_lengths == length), 3),
    )
    max_extra_items = np.searchsorted(np.cumsum(candidates[:3]), residual, "right")
    if max_extra_items == 0:
        return (length,)
    if max_extra_items == 1 or candidates[-1] == residual:
        return length, candidates[-1]
    if max_extra_items == 2:
        # Pair each candidate with the longest preceding candidate that still fits in the bin.
        pair_indices = (
            np.minimum(
                np.searchsorted(candidates, residual - candidates, "right"),
                np.arange(len(candidates)),
            )
            - 1
        )
        paired_lengths = np.where(pair_indices >= 0, candidates[pair_indices], 0)
        if candidates[-1] >= (candidates + paired_lengths).max():
            return length, candidates[-1]
        if paired_lengths[-1] == paired_lengths.max():
            return length, candidates[-1], paired_lengths[-1]
    return ()


def best_fit_decreasing(histogram: np.ndarray) -> list[Bins]:
    """Assign each item, longest first, to the bin with the smallest residual capacity that fits it."""
    capacity, sorted_bins = len(histogram) - 1, []
    for length in reversed(np.flatnonzero(histogram).tolist()):
        remaining = int(histogram[length])
        while remaining:
            index = bisect_left(sorted_bins, (length,))
            bins = (
                sorted_bins.pop(index)
                if index < len(sorted_bins)
                else Bins(capacity, (), remaining)
            )
            # A bin remains the best fit for items of this length until no more of them fit.
            quantity = min(bins.room // length, remaining)
            num_used = min(bins.count, remaining // quantity)
            insort(sorted_bins, bins.plus(length, quantity, num_used))
            if bins.content and num_used < bins.count:
                insort(sorted_bins, bins._replace(count=bins.count - num_used))
            remaining -= num_used * quantity
    return sorted_bins
