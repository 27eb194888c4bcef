"""Tests for field parsers. The malformed values are synthetic."""

import csv
import io
from datetime import date, datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from clickloom.functions import parsing
from clickloom.functions.measures import click_through_rate
from clickloom.functions.text import split_quoted, split_unquoted, unquote
from clickloom.functions.times import subtract_months
from clickloom.session import setting

UUID = "0a1b2c3d-0000-4000-8000-00000000beef"
UUID_HEX = UUID.replace("-", "")

# For each parser: valid inputs with their expected values, and invalid inputs that must parse to null.
CASES = {
    parsing.parse_id: (
        {
            "007": 7,
            " -12 ": -12,
            "+3": 3,
            "0" * 40 + "1": 1,
            "9223372036854775807": 2**63 - 1,
        },
        [
            "",
            " ",
            "1.0",
            "1e3",
            "1 2",
            "\t1",
            "1\n",
            "٣",
            "9223372036854775808",
            "--1",
            "0x10",
        ],
    ),
    parsing.parse_int: (
        {"2147483647": 2**31 - 1, "-2147483648": -(2**31)},
        ["2147483648"],
    ),
    parsing.parse_money: (
        {
            " 1.5 ": Decimal("1.5"),
            "5.": Decimal(5),
            "-.5": Decimal("-0.5"),
            "+1.5E3": Decimal(1500),
            "0.00005": Decimal("0.0001"),
            "-5e-5": Decimal("-0.0001"),
            "0.00004" + "9" * 60: Decimal(0),
            "99999999999999.9999": Decimal("99999999999999.9999"),
            "1e-999999999": Decimal(0),
            "0e50": Decimal(0),
        },
        [
            "",
            ".",
            "NaN",
            "Infinity",
            "1,200.00",
            "1e",
            "1d",
            "1\n",
            "1e14",
            "99999999999999.99995",
            "1e2147483647",
        ],
    ),
    parsing.parse_date: (
        {"2024-02-29": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)},
        [
            "",
            "2023-02-29",
            "2024-1-5",
            "2024",
            " 2024-01-05",
            "2024-01-05T00:00",
            "0000-01-01",
        ],
    ),
    parsing.parse_timestamp: (
        {
            "2024-03-10": datetime(2024, 3, 10),
            "2024-03-10T02:30": datetime(2024, 3, 10, 2, 30),
            "2024-03-10 02:30+02:00": datetime(2024, 3, 10, 2, 30),
            "2024-03-10T02:30:05Z": datetime(2024, 3, 10, 2, 30, 5),
            "2024-03-10T02:30:05.5-11:30": datetime(2024, 3, 10, 2, 30, 5, 500_000),
            "2024-03-10T02:30:05.000417": datetime(2024, 3, 10, 2, 30, 5, 417),
        },
        [
            *(
                "",
                "2024",
                "20240310T023005",
                "2024-03-10Z",
                "2024-03-10T02",
                "2024-03-10T24:00",
                "2024-02-30T01:00",
            ),
            *(
                "2024-03-10T02:30:60",
                "2024-03-10T02:30:05.1234567",
                "2024-03-10T02:30 ",
                "2024-03-10t02:30",
            ),
        ],
    ),
    parsing.parse_event_id: (
        dict.fromkeys(
            [
                UUID,
                UUID.upper(),
                UUID_HEX,
                f"{{{UUID}}}",
                f"urn:uuid:{{{UUID}}}",
                f"-{UUID}--",
            ],
            UUID_HEX,
        ),
        [
            "",
            UUID_HEX[1:],
            UUID_HEX + "0",
            "g" + UUID_HEX[1:],
            f"{{{UUID}",
            f"{{{{{UUID}}}}}",
            f" {UUID}",
            UUID + "\n",
        ],
    ),
    parsing.parse_campaign_name: (
        {"Campaign_12": 12, "12": 12, "Campaign_ -012 ": -12},
        [
            "",
            "Campaign_",
            "campaign_1",
            "Promo_2",
            "Campaign_Campaign_1",
            " Campaign_1",
        ],
    ),
    parsing.parse_gender: (
        {"Male": "Male", "Non_Binary": "Non-Binary"},
        ["", "female", "Male ", "Unknown"],
    ),
    parsing.parse_device: ({" TV|Box|": " TV;Box;", "": ""}, []),
    parsing.parse_targeting: (
        {
            "Age 21-35, Books, Japan": (21, 35, " Books", " Japan"),
            "Age 40-20yrs,,": (40, 20, "", ""),
        },
        [
            "",
            "Age 1-2,a",
            "Age 1-2,a,b,c",
            "age 1-2,a,b",
            " Age 1-2,a,b",
            "Age 1-,a,b",
            "Age 1-99999999999,a,b",
        ],
    ),
}


def apply(spark, column_fn, inputs) -> list:
    df = spark.createDataFrame([(text,) for text in inputs], "text string")
    return [row[0] for row in df.select(column_fn(F.col("text"))).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("parser", CASES, ids=lambda parser: parser.__name__)
def test_parses_valid_inputs_and_returns_null_for_invalid_inputs(spark, parser, ansi):
    valid_cases, invalid_inputs = CASES[parser]
    expected = valid_cases | dict.fromkeys([*invalid_inputs, None])
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        assert dict(zip(expected, apply(spark, parser, expected))) == expected


def test_parse_flag_requires_exact_match(spark):
    assert (
        apply(
            spark, parsing.parse_flag, ["True", "true", "TRUE", "1", "True ", "", None]
        )
        == [True] + [False] * 6
    )


def test_parse_interests_preserves_empty_and_duplicate_items(spark):
    assert apply(spark, parsing.parse_interests, ["Music, Music,", "", None]) == [
        ["Music", " Music", ""],
        [""],
        [""],
    ]


def test_quoted_csv_lines_round_trip(spark):
    rng = Random(0)
    rows = [
        [
            "".join(rng.choices('a, "é\\', k=rng.randrange(5)))
            for _ in range(rng.randrange(1, 6))
        ]
        for _ in range(500)
    ]
    rows.append(['a"' * 50_000, "b" * 100_000])
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)

    def parse_fields(line):
        return F.transform(split_quoted(line), unquote)

    assert apply(spark, parse_fields, buffer.getvalue().splitlines()) == rows


def test_split_unquoted_treats_quotes_as_literals(spark):
    assert apply(spark, split_unquoted, [' \t"a, b", \t']) == [['"a', ' b"', ""]]


def test_click_through_rate_rounds_half_up(spark):
    counts = [
        (1, 3),
        (2, 3),
        (1, 128),
        (1, 2_000_000),
        (1, 2_000_001),
        (0, 5),
        (10**15, 10**15),
    ]
    df = spark.createDataFrame(counts, "total_clicks long, total_impressions long")
    rates = [row[0] for row in df.select(click_through_rate()).collect()]
    assert rates == [33.3333, 66.6667, 0.7813, 0.0001, 0.0, 0.0, 100.0]


def test_subtract_months_preserves_time_and_clamps_to_month_end():
    assert subtract_months(datetime(2024, 3, 31, 10)) == datetime(2024, 2, 29, 10)
    assert subtract_months(datetime(2025, 1, 31, 10), 2) == datetime(2024, 11, 30, 10)
