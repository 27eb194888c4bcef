"""Tests for chat template formatting and parsing. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickloom.llm.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    format_conversations,
    parse_conversations,
)
from clickloom.llm.jobs import chat_report
from tests.llm.samples import EDGE_CASE_TEXTS

SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
SHARED_END_TEMPLATE = ChatTemplate(
    roles=(("user", "<|user|>", "<|end|>"), ("assistant", "<|assistant|>", "<|end|>")),
    other_role=("<|as|>", "<|says|>", "<|end|>"),
)


def turns(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )


def test_only_conflicting_content_is_escaped(spark):
    rows = [
        (1, 2, "assistant", "é </s>"),
        (1, 1, "user", r"a\b [x]"),
        (1, 0, "system", r"<\s>"),
        (1, 3, "tool", "4"),
    ]
    row = format_conversations(turns(spark, rows)).first()
    assert row.formatted == (
        r"<<SYS>> <\\s> <</SYS>>[INST] a\b [x] [/INST][REPLY] é <\/s> </s>[ROLE] tool [TEXT] 4 [/ROLE]"
    )
    assert [
        row.formatted[span.start : span.start + span.length] for span in row.loss_spans
    ] == [r"é <\/s>"]


@pytest.mark.parametrize("template", [DEFAULT_TEMPLATE, SHARED_END_TEMPLATE])
def test_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        *(token[1:] for token in template.controls),
        *"<<[[\\\\  \n$é🙂",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    def choose_role():
        return rng.choice(
            [
                "user",
                "assistant",
                "assistant",
                "system",
                None,
                generate_adversarial_text(),
            ]
        )

    rows = [
        (n % 40, n, choose_role(), generate_adversarial_text()) for n in range(2000)
    ]
    rows += [
        (50, turn_index, "assistant", text)
        for turn_index, text in enumerate(EDGE_CASE_TEXTS.values())
    ]
    expected = defaultdict(list)
    for conv_id, _, role, text in rows:
        expected[conv_id].append((role or "", text or ""))
    turns_df = turns(spark, rows[::-1]).withColumns(
        {name: F.lit(1) for name in ("part", "pieces", "span", "formatted")}
    )
    actual = defaultdict(list)
    for row in (
        parse_conversations(format_conversations(turns_df, template), template)
        .orderBy("part")
        .collect()
    ):
        actual[row.conv_id] += row.turns
        assert row.loss_text == "".join(
            text for role, text in row.turns if role == "assistant"
        )
    assert actual == expected


def test_handles_tied_turns_duplicates_and_nulls(spark):
    rows = [
        (1, None, "user", "last"),
        *((1, 0, "user", text) for text in "baa"),
        (None, 0, "user", "c"),
    ]
    [row] = parse_conversations(format_conversations(turns(spark, rows))).collect()
    assert ([turn.text for turn in row.turns], row.loss_text) == (
        ["a", "a", "b", "last"],
        "",
    )


def test_long_conversation_is_split_into_parts_and_reported_as_one_row(spark):
    turns_df = turns(spark, [(1, n, "assistant", f"<s>{n}") for n in range(5000)])
    assert format_conversations(turns_df).count() == 5
    [row] = chat_report(turns_df).collect()
    expected_loss_text = "".join(f"<s>{n}" for n in range(5000))
    assert (row.n_turns, row.loss_sha256) == (
        5000,
        hashlib.sha256(expected_loss_text.encode()).hexdigest(),
    )


def test_ambiguous_template_raises(spark):
    template = ChatTemplate((("user", "<a>", "<b>"), ("assistant", "<a>", "<b>")))
    with pytest.raises(Exception, match="cannot give back"):
        format_conversations(
            turns(spark, [(1, 0, "assistant", "hi")]), template
        ).collect()


def test_empty_input_returns_no_rows(spark):
    assert parse_conversations(format_conversations(turns(spark, []))).collect() == []
