"""Score documents by toxicity category with a classifier chain trained on labelled examples.

The chain is fitted on a bounded sample and has a few thousand parameters. Scoring is a single pass over
the full texts, with no shuffle. Features are words and their stems, weighted by term frequency. Long
documents are scored per passage so that large amounts of benign text cannot dilute a toxic passage.
"""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm import arrays
from clickloom.llm.arrays import Texts
from clickloom.llm.classifier_chain import ClassifierChain, Features, fit_chain
from clickloom.llm.corpus import select_texts, workspace
from clickloom.llm.workers import ship_package
from clickloom.sources.scratch import materialize

CATEGORIES = ("threat", "contempt", "insult", "toxic")

# Keywords used to weakly label toxic examples when a category has no label column.
SEED_WORDS = {
    "threat": ("hurt", "kill", "murder", "shoot", "stab"),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "scum",
        "subhuman",
        "trash",
        "vermin",
        "worthless",
    ),
    "insult": ("dumb", "fool", "idiot", "imbecile", "jerk", "loser", "moron", "stupid"),
}

_TERM_HASH_BITS = 22
_STEM_BYTES = (4, 6)
_TYPICAL_WORDS = 100
_PASSAGE_WORDS = 500


def train(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = CATEGORIES,
    seed_words: Mapping[str, Sequence[str]] = SEED_WORDS,
    max_examples: int = 10_000,
    max_example_bytes: int = 1 << 24,
    folds: int = 3,
) -> ClassifierChain:
    """Fit a classifier chain that predicts ``categories`` in order; the last is the overall label.

    ``labels`` must have a ``doc_id`` and a 0/1 column for the last category. An earlier category without
    a column is assigned to positive examples that contain one of its ``seed_words``. Null labels are
    treated as unknown, and duplicate labels for a document resolve to the maximum. A category with no
    positive examples is never predicted.

    Examples are sampled by a hash of their ids: at most ``max_examples`` whole documents, with at most
    ``max_example_bytes`` of text in total. Identical texts are assigned to the same fold.
    """
    ship_package(docs.sparkSession)
    overall_label = categories[-1]
    label_cols = [
        name for name in categories if name in labels.columns or name == overall_label
    ]
    doc_labels = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        *(F.max(F.col(name).cast("double") >= 0.5).alias(name) for name in label_cols)
    )
    texts = select_texts(docs)
    with workspace(docs.sparkSession):
        matched_labels = doc_labels.where(F.col(overall_label).isNotNull()).join(
            texts.select("doc_id"), "doc_id"
        )
        sampled_labels = materialize(
            matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
        )
        examples = _limit_to_byte_budget(
            materialize(texts.join(F.broadcast(sampled_labels), "doc_id")),
            max_example_bytes,
        )
        weak_labels = {
            name: F.col(overall_label) & _contains_any_word(seed_words[name])
            for name in categories
            if name not in label_cols
        }
        targets = (weak_labels.get(name, F.col(name)) for name in categories)
        target_cols = (
            target.cast("double").alias(name)
            for name, target in zip(categories, targets)
        )
        train_labels = examples.select(
            "doc_id",
            F.pmod(F.xxhash64("text"), F.lit(folds)).alias("fold"),
            *target_cols,
        )
        train_labels = train_labels.toArrow().sort_by("doc_id")
        features = _collect_features(examples.select("doc_id", "text"))
    return fit_chain(
        features,
        {name: train_labels[name].to_numpy() for name in categories},
        train_labels["fold"].to_numpy(),
    )[0]


def score(docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5) -> DataFrame:
    """Return each document's ``doc_id``, a ``p_<category>`` per classifier, and the ``toxic`` and ``kept`` flags.

    Each probability is the maximum over the document's passages. A document is toxic if the last category's
    probability is at least ``threshold``. Null and empty texts have no words and are always kept. Null and
    duplicate ids are handled as in :func:`~clickloom.llm.corpus.select_texts`, other columns are ignored,
    and empty input returns no rows.
    """
    ship_package(docs.sparkSession)
    names = [f"p_{category}" for category in chain.links]
    schema = ", ".join(["doc_id long", *(f"`{name}` double" for name in names)])
    is_toxic = F.col(names[-1]) >= threshold
    scored = select_texts(docs).mapInArrow(
        partial(_score_batches, chain, names), schema
    )
    return scored.withColumns({"toxic": is_toxic, "kept": ~is_toxic})


def _contains_any_word(words: Sequence[str]) -> Column:
    return F.col("text").rlike(rf"(?iU)\b(?:{'|'.join(map(re.escape, words))})\b")


def _limit_to_byte_budget(examples: DataFrame, budget: int) -> DataFrame:
    """Greedily select examples that fit the byte budget, in sampling order. The input row count must be bounded."""
    selected_ids = []
    for _, doc_id, size in sorted(
        examples.select(
            F.xxhash64("doc_id"), "doc_id", F.octet_length("text")
        ).collect()
    ):
        if size <= budget:
            selected_ids.append(doc_id)
            budget -= size
    ids_df = examples.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(selected_ids, pa.int64())})
    )
    return examples.join(F.broadcast(ids_df), "doc_id")


def _iter_lowercase_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Texts]:
    lowercased = (
        pa.record_batch(
            {"doc_id": batch["doc_id"], "text": pc.utf8_lower(batch["text"])}
        )
        for batch in batches
    )
    return arrays.iter_text_blocks(lowercased)


def _find_word_spans(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return texts.words(
        (texts.data - ord("a") < 26)
        | (texts.data - ord("0") < 10)
        | (texts.data >= 0x80)
    )


def _extract_features(
    texts: Texts, starts: np.ndarray, lengths: np.ndarray, n_words: np.ndarray
) -> Features:
    """Compute hashed term features for each group of ``n_words`` words: sqrt(occurrences per 100 words), capped at 1."""
    data = texts.data
    row_idx = arrays.parent_indices(n_words)
    prefixes = arrays.sliding_uint64(data)[starts]
    hashed_terms = [(row_idx, arrays.hash_spans(data, starts, lengths))]
    for stem_bytes in _STEM_BYTES:
        longer_words = np.flatnonzero(lengths > stem_bytes)
        hashed_terms.append(
            (
                row_idx[longer_words],
                arrays.mix64(
                    prefixes[longer_words] & arrays.LOW_BYTE_MASKS[stem_bytes]
                ),
            )
        )
    keys = np.concatenate(
        [
            rows << _TERM_HASH_BITS | (hashes >> 64 - _TERM_HASH_BITS).view(np.int64)
            for rows, hashes in hashed_terms
        ]
    )
    keys, counts = np.unique(keys, return_counts=True)
    rows = (keys >> _TERM_HASH_BITS).astype(np.int32)
    terms = (keys & (1 << _TERM_HASH_BITS) - 1).astype(np.int32)
    term_freq = counts * (_TYPICAL_WORDS / np.maximum(n_words, 1))[rows]
    return Features(
        len(n_words), rows, terms, np.sqrt(np.minimum(term_freq, 1), dtype=np.float32)
    )


def _collect_features(examples: DataFrame) -> Features:
    """Compute the bounded sample's features on the executors and collect them in ``doc_id`` order."""

    def featurize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for texts in _iter_lowercase_blocks(batches):
            n_docs, rows, terms, values = _extract_features(
                texts, *_find_word_spans(texts)
            )
            sizes = np.bincount(rows, minlength=n_docs)
            yield pa.record_batch(
                [
                    texts.doc_ids,
                    arrays.to_binary_array(terms, sizes),
                    arrays.to_binary_array(values, sizes),
                ],
                names,
            )

    names = ["doc_id", "terms", "values"]
    table = (
        examples.mapInArrow(
            featurize_partition, "doc_id long, terms binary, values binary"
        )
        .toArrow()
        .sort_by("doc_id")
    )
    (terms, offsets), (values, _) = arrays.flatten_strings(
        table["terms"]
    ), arrays.flatten_strings(table["values"])
    rows = np.repeat(np.arange(len(table), dtype=np.int32), np.diff(offsets) // 4)
    return Features(len(table), rows, terms.view(np.int32), values.view(np.float32))


def _score_batches(
    chain: ClassifierChain, names: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts in _iter_lowercase_blocks(batches):
        starts, lengths, n_words = _find_word_spans(texts)
        n_passages = n_words // _PASSAGE_WORDS + 1
        doc_idx = arrays.parent_indices(n_passages)
        words_per_passage = (
            n_words[doc_idx] + arrays.concat_ranges(0, n_passages)
        ) // n_passages[doc_idx]
        probabilities = chain.predict(
            _extract_features(texts, starts, lengths, words_per_passage)
        )
        max_probabilities = np.maximum.reduceat(
            probabilities, arrays.counts_to_offsets(n_passages)[:-1]
        )
        yield pa.record_batch(
            [texts.doc_ids, *(max_probabilities.T * (n_words > 0))], ["doc_id", *names]
        )
