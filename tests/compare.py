"""Compare DataFrames with DuckDB query results or with each other, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each ``<name>.parquet`` in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> int:
    """Assert that ``actual`` matches the result of running ``query`` in DuckDB.

    Return the row count so callers can check that the results were not both empty.
    """
    expected = connect_duckdb(data_dir).sql(query).to_arrow_table()
    assert_same_table(actual.toArrow(), expected)
    return expected.num_rows


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and values match, comparing floats to nine significant digits."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
