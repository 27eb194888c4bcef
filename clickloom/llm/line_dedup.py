"""Remove blocks of lines that a document shares with earlier documents, using pairwise alignment.

The result equals aligning every document with every earlier one, but requires far fewer pairs. Each
line of a block belongs to a run within that block that just reaches the removal threshold, counted
from the run's first or last line. Only documents containing such a run can cause the line's removal.

Each document is first aligned with the earliest document containing each of its runs; for the nth
occurrence of a run, the earliest with n occurrences. This resolves nearly all lines. Runs with remaining
lines are then checked against the other documents containing them, in rounds of increasing size, until
the lines are removed or no candidates remain. Only hashes of shared lines are aligned, since no other
line can match.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.corpus import select_texts, join_pair_values, workspace
from clickloom.llm.expressions import indices, let
from clickloom.llm.patience import align
from clickloom.llm.workers import ship_package
from clickloom.operators.bloom import apply_bloom_filter
from clickloom.sources.scratch import materialize

_WHITESPACE = " \t\r\x0b\x0c"
_LINE_FIELDS = ("rank", "line_no", "hash", "chars")
_RUN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "run": pa.int64(),
        "nth": pa.int32(),
        "line_nos": pa.list_(pa.int32()),
    }
)
_ROUND_GROWTH_FACTOR = 16


def remove_common_blocks(
    docs: DataFrame, min_block_chars: int = 20, rare_limit: int = 16
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_lines``, ``removed_lines`` (0-based) and remaining ``text``.

    Lines are split on line feeds and trimmed before comparison. A block is a run of aligned lines that
    are consecutive in both documents, ignoring blank lines. It is removed from the document with the
    larger id if it has at least ``min_block_chars`` characters, so a lone ``}`` or ``Thanks`` is kept.
    Blank lines and the first occurrence of any line are always kept. A run found in at most ``rare_limit``
    documents is checked against all of them in one round; the limit affects scheduling, not results.

    Null text is treated as empty, which is one blank line. Null and duplicate ids are handled as in
    :func:`~clickloom.llm.corpus.documents`, other columns are ignored, and empty input returns no rows.
    """
    ship_package(docs.sparkSession)
    texts = select_texts(docs)
    with workspace(docs.sparkSession) as persist_result:
        shared_lines = _filter_shared_lines(materialize(_hash_lines(texts)))
        sorted_lines = F.sort_array(F.collect_list(F.struct(*_LINE_FIELDS)))
        line_metadata = materialize(
            shared_lines.groupBy("doc_id").agg(sorted_lines.alias("lines"))
        )
        lines_to_remove = _find_lines_to_remove(
            line_metadata, min_block_chars, rare_limit
        )
        removals = persist_result(
            lines_to_remove.groupBy("doc_id").agg(
                F.sort_array(F.collect_set("line_no")).alias("removed")
            )
        )

    lines = F.split("text", "\n")
    removed_lines = F.coalesce("removed", F.array().cast("array<int>"))
    remaining_lines = let(
        lines,
        lambda arr: F.transform(
            F.array_except(indices(F.size(arr)), removed_lines), lambda i: arr[i]
        ),
    )
    # Use a sort-merge join, not a broadcast: the lists grow with the corpus and are far larger in memory than on disk.
    return texts.join(removals.hint("merge"), "doc_id", "left").select(
        "doc_id",
        F.size(lines).cast("long").alias("n_lines"),
        removed_lines.alias("removed_lines"),
        F.array_join(remaining_lines, "\n").alias("text"),
    )


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Hash each non-blank line and record its ``rank`` among the document's non-blank lines."""
    numbered_lines = F.transform(
        F.split("text", "\n"),
        lambda line, line_no: F.struct(
            line_no.alias("line_no"), F.btrim(line, F.lit(_WHITESPACE)).alias("content")
        ),
    )
    non_blank_lines = F.filter(numbered_lines, lambda line: line["content"] != "")
    return texts.select(
        "doc_id", F.posexplode(non_blank_lines).alias("rank", "line")
    ).select(
        "doc_id",
        "rank",
        "line.line_no",
        F.xxhash64("line.content").alias("hash"),
        F.length("line.content").alias("chars"),
    )


def _filter_shared_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that appear in more than one document."""
    doc_id_ranges = lines.groupBy("hash").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    shared_hashes = materialize(doc_id_ranges.where("first < last").select("hash"))
    return apply_bloom_filter(lines, shared_hashes, ["hash"]).join(
        shared_hashes, "hash"
    )


def _find_lines_to_remove(
    line_metadata: DataFrame, min_block_chars: int, rare_limit: int
) -> DataFrame:
    """Return the ``doc_id`` and ``line_no`` of each line removed by alignment with an earlier document."""

    def find_removals(candidate_pairs: DataFrame) -> DataFrame:
        pairs = materialize(
            candidate_pairs.where("other_id < doc_id")
            .select("doc_id", "other_id")
            .distinct()
        )
        pairs_with_lines = join_pair_values(pairs, line_metadata, "lines")
        lines = pairs_with_lines.mapInArrow(
            partial(_align_lines, min_block_chars), "doc_id long, line_no int"
        )
        return materialize(lines.distinct())

    schema = "doc_id long, run long, nth int, line_nos array<int>"
    runs = materialize(
        line_metadata.mapInArrow(partial(_hash_runs, min_block_chars), schema)
    )
    earliest_docs = runs.groupBy("run", "nth").agg(
        F.min("doc_id").alias("other_id"), F.count("*").alias("holders")
    )
    earliest_docs = materialize(earliest_docs.where("holders > 1")).hint("merge")
    removals = new_removals = find_removals(runs.join(earliest_docs, ["run", "nth"]))

    repeated_runs = runs.join(earliest_docs.where("nth = 1").drop("nth"), "run").where(
        "other_id < doc_id"
    )
    pending = repeated_runs.select(
        "doc_id", "run", "holders", F.explode("line_nos").alias("line_no")
    )
    run_docs = runs.where("nth = 1").select("run", F.col("doc_id").alias("other_id"))
    # Bucket documents by hash, because ranking them would shuffle all documents of a frequent run into one task.
    bucket = F.pmod(F.xxhash64("other_id"), F.col("holders"))
    start, end = 0, max(rare_limit, 1)
    while True:
        pending = pending.where(F.col("holders") > start)
        pending = materialize(
            pending.join(new_removals.hint("merge"), ["doc_id", "line_no"], "left_anti")
        )
        if pending.isEmpty():
            return removals
        candidates = run_docs.join(
            pending.select("run", "holders").distinct(), "run"
        ).where(bucket.between(start, end - 1))
        new_removals = find_removals(
            pending.select("doc_id", "run").distinct().join(candidates, "run")
        )
        removals = removals.union(new_removals)
        start, end = end, end * _ROUND_GROWTH_FACTOR


def _hash_runs(
    min_block_chars: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each shortest run's hash, line numbers and 1-based occurrence number within its document."""
    for batch in batches:
        rows = []
        for doc_id, line_metadata in zip(
            batch["doc_id"].to_pylist(), _iter_line_metadata(batch["lines"])
        ):
            run_counts = Counter()
            for start, end in _find_shortest_runs(line_metadata, min_block_chars):
                run_hash = hash(tuple(line_metadata["hash"][start:end]))
                run_counts[run_hash] += 1
                rows.append(
                    (
                        doc_id,
                        run_hash,
                        run_counts[run_hash],
                        line_metadata["line_no"][start:end],
                    )
                )
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=_RUN_SCHEMA)


def _find_shortest_runs(
    line_metadata: dict[str, list[int]], min_block_chars: int
) -> list[tuple[int, int]]:
    """Return the shortest slices of consecutive lines reaching ``min_block_chars``, in both directions from each line."""
    ranks, slices = line_metadata["rank"], set()
    for start, step in product(range(len(ranks)), (1, -1)):
        i, n_chars = start, 0
        while 0 <= i < len(ranks) and ranks[i] - ranks[start] == i - start:
            n_chars += line_metadata["chars"][i]
            if n_chars >= min_block_chars:
                slices.add((min(start, i), max(start, i) + 1))
                break
            i += step
    return sorted(slices)


def _align_lines(
    min_block_chars: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_ids, lines_to_remove = [], []
        pairs = zip(
            batch["doc_id"].to_pylist(),
            _iter_line_metadata(batch["lines"]),
            _iter_line_metadata(batch["other_lines"]),
        )
        for doc_id, later, earlier in pairs:
            for block in _find_common_blocks(earlier, later):
                if sum(later["chars"][i] for i in block) >= min_block_chars:
                    doc_ids += [doc_id] * len(block)
                    lines_to_remove += [later["line_no"][i] for i in block]
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "line_no": pa.array(lines_to_remove, pa.int32()),
            }
        )


def _iter_line_metadata(column: pa.ListArray) -> Iterator[dict[str, list[int]]]:
    fields = {name: column.values.field(name).to_numpy() for name in _LINE_FIELDS}
    offsets = column.offsets.to_pylist()
    for start, end in zip(offsets, offsets[1:]):
        yield {name: values[start:end].tolist() for name, values in fields.items()}


def _find_common_blocks(
    earlier: dict[str, list[int]], later: dict[str, list[int]]
) -> Iterator[list[int]]:
    """Return indices into ``later``, grouped into blocks of matching lines that are consecutive in both documents."""
    matches = enumerate(align(earlier["hash"], later["hash"]))
    keyed_matches = (
        ((earlier["rank"][i] - match_no, later["rank"][j] - match_no), j)
        for match_no, (i, j) in matches
    )
    return (
        [index for _, index in block]
        for _, block in groupby(keyed_matches, key=lambda match: match[0])
    )
