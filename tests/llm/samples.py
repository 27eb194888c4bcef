"""Small test corpora and helpers. All text is synthetic."""

import random
from collections.abc import Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
CONFLICTING_COLUMNS = (
    "kept",
    "count",
    "row",
    "rest",
    "bucket",
    "words",
    "label",
    "length",
    "spans",
    "ids",
    "toxic",
    "a.b",
)


def generate_text(seed: int, num_words: int, words_per_line: int = 12) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghijklmnoprstuéß", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line]) + "."
        for start in range(0, num_words, words_per_line)
    )


EDGE_CASE_TEXTS = {
    -(2**63): generate_text(1, 80),
    -1: None,
    0: "",
    1: " \t\n\r\x0b\x0c ",
    2: "x",
    3: "  two  spaces,\n\n\nblank lines\r\nand a tail   ",
    4: "nul\x00inside \x00\x00",
    5: "İstanbul K ÉCOLE école 漢字 🙂🙂 no break ▁mark▁   it's <|endoftext|> </s>",
    6: "a" * 3000,
    7: "a" * 2999,
    8: "one two three " * 200,
    9: generate_text(2, 30_000),
    10: generate_text(2, 30_000),
    11: " ",
    2**63 - 1: generate_text(1, 80),
}


def make_docs_df(
    spark: SparkSession, texts: Mapping[int, str | None] | list[tuple]
) -> DataFrame:
    """Build a documents DataFrame from an id-to-text mapping or from tuples of the leading schema columns."""
    rows = (
        [(*row, "en", "web") for row in texts.items()]
        if isinstance(texts, Mapping)
        else texts
    )
    records = [dict(zip(SCHEMA.names, row), n_chars=len(row[1] or "")) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).coalesce(2)


def make_dirty_docs_df(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    """Build a documents DataFrame with added duplicate rows, null ids, null values and conflicting column names."""
    rows = [
        (doc_id, text, None if doc_id % 2 else "en", None if doc_id % 3 else "web")
        for doc_id, text in texts.items()
    ]
    dirty_rows = [
        *rows[:3],
        (rows[0][0], None, None, None),
        (None, rows[0][1], "en", "web"),
        (None, None, None, None),
    ]
    return make_docs_df(spark, rows + dirty_rows).withColumns(
        {name: F.lit(7) for name in CONFLICTING_COLUMNS}
    )


def read_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def collect_by_id(df: DataFrame, *columns: str) -> dict[int, tuple]:
    """Collect the given columns into a dict keyed by ``doc_id``, asserting that the ids are unique."""
    rows = df.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}
