"""Reject documents whose text statistics are outliers for their language and source.

Instead of per-statistic thresholds, a robust mean and covariance are estimated for each language and source
(:mod:`~clickloom.llm.robust`), and each document is scored by its Mahalanobis distance from that estimate.
Only built-in Spark expressions are used, and no text is shuffled.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm import robust
from clickloom.llm.corpus import select_texts, workspace
from clickloom.llm.expressions import indices, let
from clickloom.operators.relational import pushdown_barrier
from clickloom.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_DUP_LINES_EXPR = "sqrt(n_dup_lines / n_lines)"
_REPEAT_WORDS_EXPR = "sqrt(n_repeat_words / n_words)"
# Maps each feature expression to its minimum standard deviation. Log and square root transforms
# make lengths and ratios approximately normal.
_FEATURE_STDDEV_FLOORS = {
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / word_chars)": 0.02,
    "sqrt(n_non_letters / word_chars)": 0.04,
    _DUP_LINES_EXPR: 0.12,
    _REPEAT_WORDS_EXPR: 0.10,
}
# The repetition floors tolerate a duplicate line in a short text. Longer texts have less sampling noise, so the
# floors shrink by the square root of the relative length. This is capped, since long texts naturally repeat phrases.
_RELATIVE_LENGTH_EXPRS = {
    _DUP_LINES_EXPR: "n_lines / 10",
    _REPEAT_WORDS_EXPR: "n_words / 200",
}
_MAX_SHRINK_FACTOR = 3
_BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def score_quality(
    docs: DataFrame,
    max_distance: float = 9.0,
    min_cohort_size: int = 30,
    support_fraction: float = 0.75,
) -> DataFrame:
    """Return one row per document with its text statistics, ``base_failed``, robust ``distance`` and ``kept``.

    A document fails the base rules if it has fewer than 50 words, or if over half of them are in repeated
    trigrams. It then has a null distance and is excluded from fitting. Other documents are kept if they are
    within ``max_distance`` standard deviations of their ``lang`` and ``source`` cohort. A cohort with fewer
    than ``min_cohort_size`` passing documents falls back to the estimate for its whole language. The
    tolerated fraction of repeated lines or words decreases with document length.

    A null text has no words, and a null language or source is treated as a regular value. Null and duplicate
    ids are handled as in :func:`~clickloom.llm.corpus.select_texts`, extra columns are ignored, and empty
    input returns no rows.
    """
    source_key = F.to_json(F.struct("lang", F.array("source").alias("source")))
    language_key = F.to_json(F.struct("lang"))
    features = [
        F.expr(feature_expr).alias(f"x{i}")
        for i, feature_expr in enumerate(_FEATURE_STDDEV_FLOORS)
    ]
    with workspace(docs.sparkSession) as persist_result:
        stats = materialize(text_statistics(docs).withColumn("cohort", source_key))
        passing_docs = stats.where(~F.col("base_failed"))
        cohort_flags = materialize(
            passing_docs.groupBy("cohort").agg(
                (F.count("*") >= min_cohort_size).alias("stands_alone")
            )
        )
        cohort_key = F.when(F.col("stands_alone"), F.col("cohort")).otherwise(
            language_key
        )
        cohort_columns = cohort_key.alias("cohort"), language_key.alias("all")
        points = robust.with_estimates(passing_docs, cohort_flags).select(
            *_BASE_COLUMNS, "n_lines", *cohort_columns, *features
        )
        points = materialize(points.hint("rebalance"))

        training_points = points.withColumn(
            "cohort", F.explode(F.array_distinct(F.array("cohort", "all")))
        )
        estimates = robust.fit(
            training_points, list(_FEATURE_STDDEV_FLOORS.values()), support_fraction
        )
        distance = F.round(F.sqrt(robust.squared_distance(len(features))), 6).alias(
            "distance"
        )
        scored_docs = robust.with_cholesky_factors(
            robust.with_estimates(points, estimates), _build_stddev_floor_exprs()
        ).select(*_BASE_COLUMNS, distance)
        result = persist_result(
            scored_docs.unionByName(
                stats.where("base_failed").select(*_BASE_COLUMNS),
                allowMissingColumns=True,
            )
        )
    return result.withColumn(
        "kept", ~F.col("base_failed") & (F.col("distance") <= max_distance)
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, full-text counts and ``base_failed`` for each document."""
    words, lines = F.col("words"), F.col("lines")
    split_columns = pushdown_barrier(
        words=F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
        lines=F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    count_exprs = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
        "n_non_letters": F.regexp_count(
            "text", F.lit(r"[\x21-\x40\x5B-\x60\x7B-\x7E]")
        ),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
    }
    count_columns = pushdown_barrier(
        **{name: expr.cast("long") for name, expr in count_exprs.items()}
    )
    key_columns = [
        "doc_id",
        *(F.col(name).cast("string").alias(name) for name in ("lang", "source")),
    ]
    base_failed_expr = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    stats = (
        select_texts(docs, "lang", "source")
        .select("*", split_columns)
        .select(*key_columns, count_columns)
    )
    return stats.withColumn("base_failed", F.expr(base_failed_expr))


def _build_stddev_floor_exprs() -> list[str]:
    """Build a SQL expression for each feature's minimum standard deviation, adjusted for document length."""
    return [
        f"{floor}D / least(greatest(sqrt({_RELATIVE_LENGTH_EXPRS.get(feature_expr, 1)}), 1), {_MAX_SHRINK_FACTOR})"
        for feature_expr, floor in _FEATURE_STDDEV_FLOORS.items()
    ]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text.

    Integers sort much faster than strings, so trigrams are first sorted by hash, with their
    position packed into the low bits. Only trigrams with matching hashes are compared as text.
    """

    def get_trigram(position: Column) -> list[Column]:
        return [words[position + offset] for offset in range(3)]

    def encode_sort_key(position: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_trigram(position)), 32).bitwiseOR(position)

    def decode_sort_key(key: Column) -> Column:
        position = key.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(position)).alias("text"),
            position.alias("place"),
        )

    candidates = _find_duplicate_entries(
        F.transform(indices(F.size(words) - 2), encode_sort_key),
        lambda key: F.shiftright(key, 32),
    )
    duplicates = _find_duplicate_entries(
        F.transform(candidates, decode_sort_key), lambda entry: entry["text"]
    )
    covered_positions = F.flatten(
        F.transform(
            duplicates, lambda entry: F.sequence(entry["place"], entry["place"] + 2)
        )
    )
    return F.size(F.array_distinct(covered_positions))


def _find_duplicate_entries(
    entries: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return all entries with a duplicate ``key_fn`` value. Sorting the entries must order them by that key."""

    def filter_adjacent_duplicates(sorted_entries: Column) -> Column:
        def get_key(idx: Column) -> Column:
            return key_fn(F.get(sorted_entries, idx))

        return F.filter(
            sorted_entries,
            lambda entry, idx: key_fn(entry).isin(get_key(idx - 1), get_key(idx + 1)),
        )

    return let(F.sort_array(entries), filter_adjacent_duplicates)
