"""Splitting a hot key into slices must distribute its rows across partitions without changing the results."""

from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from clickloom.operators.sequences import (
    Sequences,
    lead,
    previous,
    remaining_sum,
    row_number,
    running_sum,
)
from clickloom.session import setting
from clickloom.sources.scratch import materialize
from tests.compare import collect_sorted


@pytest.fixture(scope="module")
def values():
    """Generate skewed rows: key 0 has half of them, mostly with the same time, and key 1 has only null values."""
    rng = Random(0)
    keys = (rng.choice([0, 0, 1, rng.randrange(200)]) for _ in range(4000))
    return sorted(
        (
            key,
            rng.choice([5, 5, 5, rng.randrange(10)]),
            row_id,
            rng.randint(-9, 9) if key != 1 else None,
        )
        for row_id, key in enumerate(keys)
    )


@pytest.fixture(scope="module")
def table(spark, values):
    shuffled_rows = Random(1).sample(values, len(values))
    return materialize(
        spark.createDataFrame(
            shuffled_rows, "key long, time long, number long, value long"
        )
    )


def expected_scan_rows(values):
    for _, group in groupby(values, key=lambda row: row[0]):
        group = list(group)
        running_total = 0
        group_total = sum(row[3] or 0 for row in group)
        last_sampled_total = None
        for row, next_row in zip(group, [*group[1:], None]):
            running_total += row[3] or 0
            yield (
                *row,
                running_total,
                group_total - running_total,
                last_sampled_total,
                next_row and next_row[2],
            )
            last_sampled_total = (
                running_total if row[2] % 900 == 0 else last_sampled_total
            )


def run_scans(df):
    return (
        Sequences.of(df, ["key"], ["time", "number"])
        .with_columns(
            so_far=running_sum("value"),
            rest=remaining_sum("value"),
            next_number=lead("number"),
        )
        .with_columns(
            rare=previous(F.when(F.col("number") % 900 == 0, F.col("so_far")))
        )
        .rows.select(*df.columns, "so_far", "rest", "rare", "next_number")
    )


def test_unsliced_keys_match_reference_implementation(table, values):
    assert collect_sorted(run_scans(table)) == list(expected_scan_rows(values))


def test_sliced_keys_match_reference_implementation(table, values, tiny_slices):
    assert collect_sorted(run_scans(table)) == list(expected_scan_rows(values))


def test_hot_key_is_split_across_tasks_when_input_is_partitioned_by_key(
    spark, table, tiny_slices
):
    with setting(spark, "spark.sql.adaptive.enabled", "false"), setting(
        spark, "spark.sql.shuffle.partitions", 32
    ):
        numbered = Sequences.of(
            table.repartition("key"), ["key"], ["time", "number"]
        ).with_columns(place=row_number())
        partition_counts = (
            numbered.rows.groupBy(F.spark_partition_id())
            .agg(F.count_if(F.col("place") > 0))
            .collect()
        )
    assert max(row_count for _, row_count in partition_counts) < 500
