"""Parse raw feed columns into typed columns and record validation errors.

A parsed row has the columns of its target table plus ``faults``, a map from each invalid field to
``missing``, ``malformed``, ``too_long`` or ``bad_gender``. A row is valid if ``faults`` is null.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom import schema
from clickloom.functions import parsing
from clickloom.operators.relational import pushdown_barrier
from clickloom.schema import TEXT_LIMITS, Table

# Takes a field's raw text and parsed value, and returns {fault code: condition} in priority order.
ValidationRule = Callable[[Column, Column], dict[str, Column]]


def _check_required(text: Column, value: Column) -> dict[str, Column]:
    return {"missing": text.isNull() | (text == ""), "malformed": value.isNull()}


def _check_optional(text: Column, value: Column) -> dict[str, Column]:
    return {"malformed": (text != "") & value.isNull()}


def _check_gender(text: Column, value: Column) -> dict[str, Column]:
    return {"missing": text.isNull(), "bad_gender": value.isNull()}


def _check_targeting(text: Column, value: Column) -> dict[str, Column]:
    long_interest, long_location = (
        too_long(value[name], name) for name in ("target_interest", "target_location")
    )
    return _check_required(text, value) | {"too_long": long_interest | long_location}


def too_long(value: Column, column_name: str) -> Column:
    return F.length(value) > TEXT_LIMITS[column_name]


@dataclass(frozen=True)
class Field:
    """A feed column with its parser, validation rule and output column name."""

    name: str
    parse: Callable[[Column], Column]
    rule: ValidationRule = _check_required
    renamed: str | None = None

    @property
    def typed_name(self) -> str:
        return self.renamed or self.name


def _text(name: str, parse: Callable[[Column], Column] = lambda text: text) -> Field:
    def check_text(text: Column, value: Column) -> dict[str, Column]:
        return {"missing": text.isNull(), "too_long": too_long(value, name)}

    return Field(name, parse, check_text)


@dataclass(frozen=True)
class Feed:
    """The column mapping from the ``raw`` table to the target ``table``. Unmapped columns are dropped."""

    raw: Table
    table: Table
    fields: tuple[Field, ...]

    def typed_column(self, typed_name: str) -> Column:
        """Return an expression that parses one column from the raw rows, for jobs that need only that column."""
        field = next(field for field in self.fields if field.typed_name == typed_name)
        return pushdown_barrier(**{typed_name: field.parse(F.col(field.name))})


CAMPAIGN_FEED = Feed(
    schema.RAW_CAMPAIGNS,
    schema.CAMPAIGNS,
    (
        Field("campaign_id", parsing.parse_id),
        _text("advertiser_name"),
        _text("campaign_name"),
        Field("campaign_start_date", parsing.parse_date),
        Field("campaign_end_date", parsing.parse_date),
        Field("targeting_criteria", parsing.parse_targeting, _check_targeting),
        _text("ad_slot_size"),
        Field("budget", parsing.parse_money),
        Field("remaining_budget", parsing.parse_money),
    ),
)
USER_FEED = Feed(
    schema.RAW_USERS,
    schema.USERS,
    (
        Field("user_id", parsing.parse_id),
        Field("age", parsing.parse_int),
        Field("gender", parsing.parse_gender, _check_gender),
        _text("user_location"),
    ),
)
EVENT_FEED = Feed(
    schema.RAW_AD_EVENTS,
    schema.AD_EVENTS,
    (
        Field("event_id", parsing.parse_event_id),
        Field("user_id", parsing.parse_id),
        Field("campaign_name", parsing.parse_campaign_name, renamed="campaign_id"),
        _text("device", parsing.parse_device),
        Field("event_ts", parsing.parse_timestamp),
        Field("bid_amount", parsing.parse_money),
        Field("ad_cost", parsing.parse_money),
        Field("was_clicked", parsing.parse_flag, _check_optional),
        Field("click_ts", parsing.parse_timestamp, _check_optional),
        Field("ad_revenue", parsing.parse_money),
    ),
)
FEEDS = (CAMPAIGN_FEED, USER_FEED, EVENT_FEED)


def parse_rows(
    raw_df: DataFrame, feed: Feed, keep_columns: Sequence[str | Column] = ("row_id",)
) -> DataFrame:
    """Parse every row of ``raw_df``, returning ``keep_columns``, the typed columns and ``faults``."""
    parsed, columns, faults = _build_parse_expressions(feed)
    return _with_fault_map(
        raw_df.select("*", parsed).select(*keep_columns, *columns, faults)
    )


def parse_valid_rows(
    raw_df: DataFrame, feed: Feed, keep_columns: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Parse ``raw_df`` and return only the rows that pass validation."""
    return (
        parse_rows(raw_df, feed, keep_columns)
        .where(F.col("faults").isNull())
        .drop("faults")
    )


def parse_csv_records(
    records: DataFrame, table: Table, keep_columns: Sequence[str]
) -> DataFrame:
    """Apply :func:`parse_rows` to CSV records. Those not marked ``complete`` get only the ``field_count`` fault."""
    feed = next(feed for feed in FEEDS if feed.table is table)
    parsed = parse_rows(
        records,
        feed,
        [*keep_columns, "complete", *(["interests"] if feed is USER_FEED else [])],
    )
    field_count_fault = F.create_map(F.lit(""), F.lit("field_count"))
    return parsed.withColumn(
        "faults",
        F.when(F.col("complete"), F.col("faults")).otherwise(field_count_fault),
    )


def explode_interests(
    users: DataFrame, keep_columns: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Explode ``interests`` into one row per item, with ``faults``. ``user_id`` must already be parsed.

    Duplicate and empty items are kept; ``item_no`` is the position in the list. An item is valid if it
    is within the length limit and the user id is not null, regardless of other faults in the user's row.
    """
    items = users.select(
        *keep_columns,
        "user_id",
        F.posexplode(parsing.parse_interests(F.col("interests"))).alias(
            "item_no", "interest"
        ),
    )
    checks = {
        "user_id": {"unreadable": F.col("user_id").isNull()},
        "interests": {"too_long": too_long(F.col("interest"), "interest")},
    }
    return _with_fault_map(items.select("*", _format_faults(checks)))


def explode_feed_interests(
    raw_users: DataFrame, keep_columns: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Apply :func:`explode_interests` directly to the raw user feed."""
    return explode_interests(
        raw_users.select(*keep_columns, "interests", USER_FEED.typed_column("user_id")),
        keep_columns,
    )


@cache
def _build_parse_expressions(feed: Feed) -> tuple[Column, list[Column], Column]:
    """Build expressions for the parsed fields, output columns and fault list. Cached because they are slow to build."""
    values = {
        f"typed_{field.typed_name}": field.parse(F.col(field.name))
        for field in feed.fields
    }
    checks = {
        field.name: field.rule(F.col(field.name), F.col(name))
        for field, name in zip(feed.fields, values)
    }
    columns = [
        F.col(
            f"typed_{name}"
            if f"typed_{name}" in values
            else f"typed_targeting_criteria.{name}"
        ).alias(name)
        for name in feed.table.columns
    ]
    return pushdown_barrier(**values), columns, _format_faults(checks)


def _format_faults(checks: dict[str, dict[str, Column]]) -> Column:
    """Format each field's first failed check into a ``faults`` string, e.g. ``age:missing,gender:bad_gender``."""

    def get_first_fault(name: str) -> Column:
        (fault, condition), *remaining = checks[name].items()
        fault_expr = F.when(condition, f"{name}:{fault}")
        for fault, condition in remaining:
            fault_expr = fault_expr.when(condition, f"{name}:{fault}")
        return fault_expr

    return pushdown_barrier(faults=F.concat_ws(",", *map(get_first_fault, checks)))


def _with_fault_map(df: DataFrame) -> DataFrame:
    """Convert the ``faults`` string to a map. Filtering nulls out of a map instead would break whole-stage codegen."""
    return df.withColumn(
        "faults", F.when(F.col("faults") != "", F.str_to_map("faults"))
    )
