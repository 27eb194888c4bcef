"""Patience diff of two sequences of line hashes."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence


def align(old_lines: Sequence[int], new_lines: Sequence[int]) -> list[tuple[int, int]]:
    """Return the index pairs of matching lines, in increasing order in both sequences.

    The common prefix and suffix are matched first. The longest common subsequence of lines that occur
    once on each side provides the anchors, and the ranges between anchors are aligned in the same way.
    A range with no such lines falls back to anchoring on first occurrences.
    """
    matches = []
    pending_ranges = [(0, len(old_lines), 0, len(new_lines))]
    while pending_ranges:
        a, a_end, b, b_end = pending_ranges.pop()
        while a < a_end and b < b_end and old_lines[a] == new_lines[b]:
            matches.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and old_lines[a_end - 1] == new_lines[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matches.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        anchors = [
            (a + i, b + j)
            for i, j in _longest_increasing_subsequence(
                _find_candidate_matches(old_lines[a:a_end], new_lines[b:b_end])
            )
        ]
        matches.extend(anchors)
        for i, j in [*anchors, (a_end, b_end)] if anchors else ():
            pending_ranges.append((a, i, b, j))
            a, b = i + 1, j + 1
    return sorted(matches)


def _find_candidate_matches(
    old_lines: Sequence[int], new_lines: Sequence[int]
) -> list[tuple[int, int]]:
    first_idx_a, first_idx_b = (
        {line: idx for idx, line in reversed(list(enumerate(lines)))}
        for lines in (old_lines, new_lines)
    )
    common_lines = first_idx_a.keys() & first_idx_b.keys()
    line_counts = Counter([*old_lines, *new_lines])
    unique_lines = [line for line in common_lines if line_counts[line] == 2]
    return sorted(
        (first_idx_a[line], first_idx_b[line]) for line in unique_lines or common_lines
    )


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of ``pairs`` with increasing second indices, using patience sorting."""
    pile_tops, chains = [], [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1], chains[pile + 1 : pile + 2] = [pair[1]], [
            (pair, chains[pile])
        ]
    subsequence, chain = [], chains[-1]
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]
