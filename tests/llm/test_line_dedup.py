import random
from collections import Counter
from itertools import combinations, groupby, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm import jobs
from clickloom.llm.line_dedup import remove_common_blocks
from clickloom.llm.patience import align
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    generate_text,
    read_texts,
    make_dirty_docs_df,
)


def brute_force_line_dedup(texts):
    """Return the line indices removed by aligning each document with all earlier ones. Assumes no ignorable whitespace."""
    lines = {n: text.split("\n") for n, text in texts.items()}
    doc_freq = Counter(line for doc_lines in lines.values() for line in set(doc_lines))
    shared = {
        n: [pos for pos, line in enumerate(doc_lines) if doc_freq[line] > 1]
        for n, doc_lines in lines.items()
    }
    removed = {n: set() for n in texts}
    for a, b in combinations(sorted(texts), 2):
        matches = align(*([lines[n][pos] for pos in shared[n]] for n in (a, b)))
        keyed_matches = [
            (shared[a][i] - rank, shared[b][j] - rank, shared[b][j])
            for rank, (i, j) in enumerate(matches)
        ]
        for _, run in groupby(keyed_matches, key=lambda match: match[:2]):
            block = [match[2] for match in run]
            if sum(len(lines[b][pos]) for pos in block) >= 20:
                removed[b].update(block)
    return {n: (sorted(positions),) for n, positions in removed.items()}


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9)), st.lists(st.integers(0, 9)))
def test_alignment_is_ordered_and_maximal(earlier, later):
    matches = align(earlier, later)
    assert all(earlier[i] == later[j] for i, j in matches)
    for (a, b), (i, j) in pairwise([(-1, -1), *matches, (len(earlier), len(later))]):
        assert a < i and b < j and not set(earlier[a + 1 : i]) & set(later[b + 1 : j])


def test_alignment_anchors_on_unique_lines():
    assert align([1, 0, 0, 0, 8], [0, 0, 0, 1, 9]) == [(0, 3)]


def test_removes_duplicate_blocks(spark):
    first, second, third = generate_text(1, 36).split("\n")
    texts = {
        1: f"{first}\n}}\n{second}\nThanks",
        2: f"new\n  {first}\r\n\n}}\nown\nThanks",
        3: f"{second}\n{third}\nBye",
        4: f"{second}\n{third}\nBye\nend",
        5: "a short\nsong in\nfour\nlines",
        6: "intro\na short\nsong in\nfour\nlines",
        7: "a short\nbroken\nsong in\nfour",
    }
    assert collect_by_id(
        remove_common_blocks(make_docs_df(spark, texts)), "removed_lines", "text"
    ) == {
        1: ([], texts[1]),
        2: ([1, 3], "new\n\nown\nThanks"),
        3: ([0], f"{third}\nBye"),
        4: ([0, 1, 2], "end"),
        5: ([], texts[5]),
        6: ([1, 2, 3, 4], "intro"),
        7: ([], texts[7]),
    }


def test_removes_common_block_whose_lines_first_appear_in_separate_documents(spark):
    menu = ["Home", "About us", "Contact", "Privacy policy"]
    notice = "Subscribe to our newsletter today"
    texts = dict(enumerate([*menu, notice]))
    texts |= {n: "\n".join([generate_text(n, 10), *menu]) for n in range(100, 140)}
    texts |= {n: f"{notice}\n{generate_text(n, 10)}\n{notice}" for n in range(200, 240)}
    texts |= {n: f"{generate_text(n, 10)}\n{notice}\nHome" for n in range(300, 340)}
    removed = collect_by_id(
        remove_common_blocks(make_docs_df(spark, texts)), "removed_lines"
    )
    assert [removed[n][0] for n in (100, 139, 239, 339)] == [
        [],
        [1, 2, 3, 4],
        [0, 2],
        [1, 2],
    ]
    assert removed == brute_force_line_dedup(texts)


def test_removes_reordered_line_that_aligns_with_only_one_of_many_documents(spark):
    first, second = generate_text(1, 24).split("\n")
    texts = {n: f"{first}\n{second}" for n in range(300)} | {
        n: f"{second}\n{first}" for n in (300, 301)
    }
    removed = collect_by_id(
        remove_common_blocks(make_docs_df(spark, texts)), "removed_lines"
    )
    assert removed[301] == ([0, 1],)
    assert removed == brute_force_line_dedup(texts)


@pytest.mark.parametrize("rare_limit", [1, 16])
def test_matches_all_pairs_alignment(spark, rare_limit):
    rng = random.Random(0)
    line_pool = [letter * rng.choice([3, 7, 12, 25]) for letter in "abcdefghijkl"]
    texts = {
        n: "\n".join(rng.choices([*line_pool, f"own {n}"], k=rng.randint(1, 14)))
        for n in range(150)
    }
    result = remove_common_blocks(make_docs_df(spark, texts), rare_limit=rare_limit)
    assert collect_by_id(result, "removed_lines") == brute_force_line_dedup(texts)


def test_handles_edge_cases_and_high_frequency_line(spark):
    unique_texts = {n: generate_text(n, 10) for n in range(100, 800)}
    texts = EDGE_CASE_TEXTS | {
        n: f"{text}\nSubscribe to our newsletter today"
        for n, text in unique_texts.items()
    }
    expected = texts | unique_texts | {100: texts[100], -1: "", 10: "", 2**63 - 1: ""}
    assert collect_by_id(
        remove_common_blocks(make_dirty_docs_df(spark, texts)), "text"
    ) == {n: (text,) for n, text in expected.items()}


def test_report_removes_only_duplicate_lines_with_high_recall_on_long_lines(
    spark, sample_dir
):
    result = collect_by_id(
        jobs.common_block_report(spark, sample_dir), "removed_lines", "text"
    )
    seen, outcomes = set(), Counter()
    for doc_id, text in sorted(read_texts(sample_dir).items()):
        lines, (removed, deduped_text) = text.split("\n"), result[doc_id]
        assert deduped_text == "\n".join(
            line for pos, line in enumerate(lines) if pos not in removed
        )
        assert all(lines[pos].strip() in seen for pos in removed)
        long_duplicates = (
            pos
            for pos, line in enumerate(lines)
            if line in seen and len(line) >= 20 and lines.count(line) == 1
        )
        outcomes.update(pos in removed for pos in long_duplicates)
        seen.update(map(str.strip, lines))
    assert outcomes[True] > 50 * outcomes[False]


def test_handles_empty_input(spark):
    assert remove_common_blocks(make_docs_df(spark, {})).collect() == []
