"""General-purpose relational helpers for DataFrames."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickloom.schema import Table


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side data, such as a file listing, without running Python on the executors."""
    column_names = [field.split()[0] for field in schema.split(",")]
    rows_json = json.dumps([dict(zip(column_names, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), f"array<struct<{schema}>>"))
    )


def pushdown_barrier(**columns: Column) -> Column:
    """Wrap expensive columns in a single-row generator to block predicate pushdown.

    Spark pushes filters through a projection by copying the expression into each filter, but cannot
    push them through a generator. The generator also gets its own method in the generated code, which
    keeps methods below the JVM's size limit for JIT compilation.
    """
    return F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
    )


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked from 1.

    Spark also applies the rank limit before the shuffle (for limits up to 1,000), so each task
    shuffles only ``k`` rows of a large group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, rank).where(F.col(rank_column) <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    return top_k_per_group(df, keys, order_by, 1, "_place").drop("_place")


def tag_rows(df: DataFrame, table: Table, tag: str) -> DataFrame:
    """Project ``df`` to the ``table_name`` and ``tag`` columns that :func:`count_rows_by_tag` expects."""
    return df.select(F.lit(table.name).alias("table_name"), F.lit(tag).alias("tag"))


def count_rows_by_tag(
    tables: Sequence[Table], tags: Sequence[str], *dfs: DataFrame
) -> DataFrame:
    """Return one row per table with a count column per tag. Inputs must have ``table_name`` and ``tag`` columns."""
    table_names = F.explode(F.lit([table.name for table in tables]))
    placeholder_rows = dfs[0].sparkSession.range(1).select(table_names, F.lit(None))
    counts = (F.count_if(F.col("tag") == tag).alias(tag) for tag in tags)
    return union_all(dfs).union(placeholder_rows).groupBy("table_name").agg(*counts)
