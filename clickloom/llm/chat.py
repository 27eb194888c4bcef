"""Render conversations as training text with round-trip validation.

Each turn is rendered unescaped, parsed and compared with its source. On a mismatch, its content is
escaped and the check is repeated. Turns are self-contained in the grammar, so a conversation
round-trips if all of its turns do. Only built-in Spark expressions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.llm.expressions import let
from clickloom.operators.relational import pushdown_barrier


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template grammar. Markers contain no whitespace and are separated from content by one space::

        conversation = turn*
        turn         = OPEN text CLOSE  |  [ROLE] role [TEXT] text [/ROLE]

    Rendered content never contains a control token. Escaping inserts a backslash after the token's
    first character, even if backslashes are already present there, which makes it reversible.
    """

    roles: tuple[tuple[str, str, str], ...] = (
        ("system", "<<SYS>>", "<</SYS>>"),
        ("user", "[INST]", "[/INST]"),
        ("assistant", "[REPLY]", "</s>"),
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    reserved: tuple[str, ...] = ("<s>", "<unk>")

    @property
    def controls(self) -> list[str]:
        return [
            *(marker for _, *markers in self.roles for marker in markers),
            *self.other_role,
            *self.reserved,
        ]

    def escape(self, text: Column) -> Column:
        patterns = (
            rf"(?<={_escape_regex(token[0])})(?=\\*+{_escape_regex(token[1:])})"
            for token in self.controls
        )
        return F.regexp_replace(text, "|".join(patterns), r"\\")

    def unescape(self, text: Column) -> Column:
        patterns = (
            rf"(?<={_escape_regex(token[0])}\\)(?=\\*+{_escape_regex(token[1:])})"
            for token in self.controls
        )
        return F.regexp_replace(text, rf"\\(?:{'|'.join(patterns)})", "")

    def render(self, role: Column, role_name: Column, body: Column) -> Column:
        """Render a turn as ``[header, body, footer]``. Roles without their own markers are labeled ``role_name``."""
        opening, separator, closing = self.other_role
        segments = F.array(
            F.concat(F.lit(f"{opening} "), role_name, F.lit(f" {separator} ")),
            body,
            F.lit(f" {closing}"),
        )
        for known_role, opening, closing in self.roles:
            segments = F.when(
                role == known_role,
                F.array(F.lit(f"{opening} "), body, F.lit(f" {closing}")),
            ).otherwise(segments)
        return segments

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of ``(role, text)`` structs. Malformed turns are null."""
        opening_markers = [opening for _, opening, _ in self.roles] + [
            self.other_role[0]
        ]
        return F.transform(
            F.split(formatted, f"(?={_build_alternation_pattern(opening_markers)})"),
            self._parse_turn,
        )

    def _parse_turn(self, turn: Column) -> Column:
        pattern = _build_alternation_pattern(self.controls)
        markers = F.regexp_extract_all(turn, F.lit(pattern), 0)
        fields = F.split(turn, f" ?(?:{pattern}) ?")
        return let(
            F.struct(markers.alias("markers"), fields.alias("fields")),
            self._read_tokens,
        )

    def _read_tokens(self, tokens: Column) -> Column:
        markers = tokens["markers"]
        fields = tokens["fields"]
        role = F.when(
            markers == F.lit(list(self.other_role)), self.unescape(F.get(fields, 1))
        )
        for known_role, *role_markers in self.roles:
            role = role.when(markers == F.lit(role_markers), known_role)
        is_valid_turn = (
            role.isNotNull() & (fields[0] == "") & (F.element_at(fields, -1) == "")
        )
        text = self.unescape(F.try_element_at(fields, F.lit(-2)))
        return F.when(is_valid_turn, F.struct(role.alias("role"), text.alias("text")))


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    trained_roles: tuple[str, ...] = ("assistant",),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render each conversation as ``formatted`` text, with ``loss_spans`` covering the text of ``trained_roles``.

    ``turns`` has ``conv_id``, ``turn`` (0, 1, ...), ``role`` and ``text``; other columns are ignored. A span has a
    zero-based ``start`` and a ``length`` in code points, and a ``byte_start`` and ``byte_length`` in UTF-8.
    The output has one row per ``conv_id`` and ``part``: a new part starts every ``turns_per_part`` turn
    numbers, which bounds task memory for very long conversations.

    Null roles and texts become empty strings. Rows are ordered by ``turn``, then by role and text; null
    turns sort last in part 0, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` are
    dropped, and empty input produces empty output. Evaluation fails if the template cannot round-trip a turn.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    valid_turns = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", role, text
    )
    part = F.coalesce(
        F.call_function("div", F.col("turn"), F.lit(turns_per_part)), F.lit(0)
    ).alias("part")
    rendered = valid_turns.select(
        "conv_id",
        part,
        "turn",
        "role",
        pushdown_barrier(pieces=_render_round_trip_safe(template)),
    )

    header = F.col("pieces")[0]
    body = F.col("pieces")[1]
    turn_text = F.array_join("pieces", "")
    turn_window = Window.partitionBy("conv_id", "part").orderBy(
        F.asc_nulls_last("turn"), "role", "pieces"
    )
    preceding_window = turn_window.rowsBetween(Window.unboundedPreceding, -1)
    span_fields = []
    for prefix, length_fn in (("", F.length), ("byte_", F.octet_length)):
        start = F.coalesce(
            F.sum(length_fn(turn_text)).over(preceding_window), F.lit(0)
        ) + length_fn(header)
        span_fields += [
            start.cast("int").alias(f"{prefix}start"),
            length_fn(body).alias(f"{prefix}length"),
        ]
    with_spans = rendered.select(
        "conv_id",
        "part",
        "role",
        F.struct(*span_fields).alias("span"),
        turn_text.alias("whole"),
    )
    return with_spans.groupBy("conv_id", "part").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("span.start", "whole")))["whole"], ""
        ).alias("formatted"),
        F.sort_array(
            F.collect_list(F.when(F.col("role").isin(*trained_roles), F.col("span")))
        ).alias("loss_spans"),
    )


def parse_conversations(
    conversations: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse formatted conversations, adding the ``turns`` and unescaped ``loss_text`` columns."""

    def extract_loss_text(data: Column) -> Column:
        slices = F.transform(
            "loss_spans",
            lambda span: F.substring(data, span["byte_start"] + 1, span["byte_length"]),
        )
        return F.array_join(
            F.transform(
                slices, lambda span_bytes: template.unescape(span_bytes.cast("string"))
            ),
            "",
        )

    text = F.col("formatted")
    parsed = pushdown_barrier(
        turns=template.parse(text),
        loss_text=let(text.cast("binary"), extract_loss_text),
    )
    return conversations.drop("turns", "loss_text").select("*", parsed)


def _render_round_trip_safe(template: ChatTemplate) -> Column:
    """Return the first rendering of a turn that round-trips, trying unescaped before escaped."""
    role, text = F.col("role"), F.col("text")
    expected = F.array(F.struct(role, text))
    attempts = (
        let(
            segments,
            lambda rendered: F.when(
                template.parse(F.array_join(rendered, "")) == expected, rendered
            ),
        )
        for segments in (
            template.render(role, role, text),
            template.render(role, *map(template.escape, (role, text))),
        )
    )
    error_message = F.format_string(
        "the template cannot give back a turn of conversation %s", "conv_id"
    )
    return F.coalesce(*attempts, F.raise_error(error_message))


def _escape_regex(literal: str) -> str:
    return "".join(
        char if char.isalnum() else rf"\x{{{ord(char):x}}}" for char in literal
    )


def _build_alternation_pattern(literals: list[str]) -> str:
    """Build a regex for the longest matching literal. A first-character lookahead rejects most positions early."""
    first_chars = _escape_regex("".join(sorted({literal[0] for literal in literals})))
    return f"(?=[{first_chars}])(?:{'|'.join(map(_escape_regex, sorted(literals, key=len, reverse=True)))})"
