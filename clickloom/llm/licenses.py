"""Find license notices with an exact set-similarity join of text blocks and templates.

A block matches a template if it contains a given percentage of the template's distinct words, in any
order, so rewrapped and lightly edited notices are detected. Words are sorted by ascending corpus
frequency. A match must include one of the template's rarest words (prefix filter), have enough words in
total (length filter) and enough after the shared word (positional filter), as in Xiao, Wang, Lin and
Yu, 2008. The filters produce no false negatives. Only built-in Spark expressions are used.
"""

import re
from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.corpus import select_texts, workspace
from clickloom.llm.expressions import ascii_lower, indices, let
from clickloom.llm.license_texts import LICENSE_PHRASES, LICENSE_TEMPLATES
from clickloom.operators.relational import pushdown_barrier, create_local_dataframe

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

LabelledTexts = Sequence[tuple[str, str]]

_INDEX_SCHEMA = (
    "token long, label string, template array<long>, needed long, skipped long"
)


class _PrefixIndexEntry(NamedTuple):
    """A ``token`` (word rank) at position ``skipped`` in a sorted template. ``needed`` is the minimum overlap."""

    token: int
    label: str
    template: list[int]
    needed: int
    skipped: int


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = LICENSE_TEMPLATES,
    phrases: LabelledTexts = LICENSE_PHRASES,
    percent: int = 90,
) -> DataFrame:
    """Return one row per document with the licenses it mentions or quotes.

    ``templates`` and ``phrases`` are (label, text) pairs. ``n_base`` counts phrase occurrences,
    ``first_word`` and ``last_word`` are the offsets of the first and last (0-based, null if none), and
    ``base_labels`` lists their labels. ``matches`` lists every block containing at least ``percent``
    percent of a template's words, with its starting ``word`` offset, ``label`` and ``containment``.
    ``labels`` combines phrase and template labels. ``score`` is 1 for a phrase match, otherwise the
    highest containment, or 0 if nothing matches. Blocks are twice as long as the longest template and
    overlap by half, so a notice always fits within one block.

    Null text has no words. Null and duplicate ids are handled as in :func:`~clickloom.llm.corpus.documents`,
    other columns are ignored, and empty input returns no rows.
    """
    tokenized_templates = [(label, _tokenize(text)) for label, text in templates]
    if (
        not tokenized_templates
        or not all(words for _, words in tokenized_templates)
        or not 0 < percent <= 100
    ):
        raise ValueError(
            "give at least one template, each with a word, and a percent between 1 and 100"
        )
    spark = docs.sparkSession
    words_column = pushdown_barrier(
        words=F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(WORD_PATTERN), 0)
    )
    tokenized_docs = select_texts(docs).select("doc_id", words_column)

    vocabulary = _sort_words_by_frequency(
        tokenized_docs, {word for _, words in tokenized_templates for word in words}
    )
    index = _build_prefix_index(tokenized_templates, vocabulary, percent)
    stride = max(len(words) for _, words in tokenized_templates)
    blocks = _build_candidate_blocks(
        F.col("words"),
        stride,
        vocabulary,
        sorted({vocabulary[entry.token] for entry in index}),
    )
    with workspace(spark) as persist_result:
        n_words = F.size("words").cast("long").alias("n_words")
        occurrences = _find_phrase_occurrences(F.col("words"), phrases).alias("places")
        scanned = persist_result(
            tokenized_docs.select(
                "doc_id", n_words, occurrences, blocks.alias("blocks")
            )
        )

    block_matches = _similarity_join(
        scanned.select("doc_id", F.inline("blocks")),
        create_local_dataframe(spark, index, _INDEX_SCHEMA),
    )
    matches = F.sort_array(
        F.collect_set(F.struct("word", "label", "containment"))
    ).alias("matches")
    joined = scanned.drop("blocks").join(
        block_matches.groupBy("doc_id").agg(matches), "doc_id", "left"
    )
    score = F.coalesce(
        F.when(F.size("places") > 0, 1.0),
        F.array_max("matches.containment"),
        F.lit(0.0),
    )
    return joined.withColumn("matches", F.coalesce("matches", F.array())).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        _format_labels(F.col("places.label")).alias("base_labels"),
        _format_labels(F.concat("places.label", "matches.label")).alias("labels"),
        score.alias("score"),
        "matches",
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _format_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def _find_phrase_occurrences(words: Column, phrases: LabelledTexts) -> Column:
    """Return the starting ``word`` offset and ``label`` of each phrase occurrence."""

    def find_occurrences(label: str, phrase: list[str]) -> Column:
        def matches_at(start: Column) -> Column:
            return reduce(
                and_,
                (words[start + offset] == word for offset, word in enumerate(phrase)),
            )

        n_candidates = F.when(
            F.array_contains(words, phrase[-1]), F.size(words) - len(phrase) + 1
        ).otherwise(0)
        starts = F.filter(indices(n_candidates), matches_at).cast("array<long>")
        return F.transform(
            starts,
            lambda start: F.struct(start.alias("word"), F.lit(label).alias("label")),
        )

    empty_array = F.array().cast("array<struct<word: long, label: string>>")
    return F.concat(
        empty_array,
        *(find_occurrences(label, _tokenize(text)) for label, text in phrases)
    )


def _sort_words_by_frequency(
    tokenized_docs: DataFrame, vocabulary: set[str]
) -> list[str]:
    """Sort the template vocabulary by ascending corpus frequency. Other words cannot affect containment."""
    occurrences = tokenized_docs.select(F.explode("words").alias("word")).where(
        F.col("word").isin(sorted(vocabulary))
    )
    frequency = dict(occurrences.groupBy("word").count().collect())
    return sorted(vocabulary, key=lambda word: (frequency.get(word, 0), word))


def _build_prefix_index(
    templates: Sequence[tuple[str, list[str]]], vocabulary: list[str], percent: int
) -> list[_PrefixIndexEntry]:
    """Index each template's prefix: its rarest tokens, at least one of which must appear in any match."""
    word_ranks = {word: rank for rank, word in enumerate(vocabulary)}
    entries = []
    for label, words in templates:
        tokens = sorted({word_ranks[word] for word in words})
        min_overlap = -(-percent * len(tokens) // 100)
        for position, token in enumerate(tokens[: len(tokens) - min_overlap + 1]):
            entries.append(
                _PrefixIndexEntry(token, label, tokens, min_overlap, position)
            )
    return entries


def _build_candidate_blocks(
    words: Column, stride: int, vocabulary: list[str], prefix_words: list[str]
) -> Column:
    """Return the starting ``word`` offset and sorted ``tokens`` of each block that contains a prefix word."""
    vocabulary_array = F.lit(vocabulary)

    def has_prefix_word(word_array: Column) -> Column:
        return F.exists(word_array, lambda word: word.isin(prefix_words))

    def get_block_words(block_index: Column) -> Column:
        size = F.least(F.size(words) - block_index * stride, F.lit(2 * stride))
        return F.transform(
            indices(size), lambda offset: words[block_index * stride + offset]
        )

    def build_block(block_index: Column) -> Column:
        known_words = F.array_distinct(
            F.filter(get_block_words(block_index), lambda word: word.isin(vocabulary))
        )
        tokens = F.sort_array(
            F.transform(
                known_words, lambda word: F.array_position(vocabulary_array, word) - 1
            )
        )
        return F.struct(
            (block_index * stride).cast("long").alias("word"), tokens.alias("tokens")
        )

    n_blocks = F.when(
        has_prefix_word(words), F.greatest(F.ceil(F.size(words) / stride) - 1, F.lit(1))
    ).otherwise(0)
    return F.transform(
        F.filter(let(n_blocks, indices), lambda i: has_prefix_word(get_block_words(i))),
        build_block,
    )


def _similarity_join(blocks: DataFrame, index: DataFrame) -> DataFrame:
    """Join each block to the templates it matches. The index is broadcast because it is as small as the templates."""
    probes = blocks.select(
        "doc_id", "word", "tokens", F.posexplode("tokens").alias("place", "token")
    )
    n_tokens = F.size("tokens")
    min_overlap = F.col("needed")
    max_overlap = F.least(
        n_tokens - F.col("place"), F.size("template") - F.col("skipped")
    )
    overlap = F.size(F.array_intersect("tokens", "template"))
    candidates = probes.join(F.broadcast(index), "token").where(
        (n_tokens >= min_overlap) & (max_overlap >= min_overlap)
    )
    return candidates.where(overlap >= min_overlap).withColumn(
        "containment", overlap / F.size("template")
    )
