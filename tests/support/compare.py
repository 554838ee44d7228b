"""Helpers for comparing results regardless of row order."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from saldora.plain_sql import load_statements


def to_tuples(rows) -> list[tuple]:
    """Convert a DataFrame, an Arrow table, or a list of dicts or tuples to a list of tuples."""
    if isinstance(rows, DataFrame | pa.Table):
        rows = _to_arrow(rows).to_pylist()
    return [
        tuple(row.values()) if isinstance(row, dict) else tuple(row) for row in rows
    ]


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order.

    Floats are compared with a small tolerance; all other values must match exactly.
    """
    actual = to_tuples(actual)
    expected = to_tuples(expected)
    actual_counts = Counter(map(_mask_floats, actual))
    expected_counts = Counter(map(_mask_floats, expected))
    extra = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    assert (extra[:3], missing[:3]) == (
        [],
        [],
    ), f"{len(extra)} surplus, {len(missing)} missing"
    assert _extract_floats(actual) == pytest.approx(_extract_floats(expected), rel=1e-9)


def run_sql(data_dir: str, sql: str):
    """Run ``sql`` in DuckDB against a dataset's tables and return an Arrow table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result, data_dir: str, query_name: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as the named SQL query."""
    expected = run_sql(data_dir, load_statements()[query_name])
    actual = _to_arrow(result)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def _to_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def _mask_floats(row: tuple) -> tuple:
    return tuple(float if isinstance(value, float) else value for value in row)


def _extract_floats(rows: list[tuple]) -> list[float]:
    float_rows = [row for row in rows if any(isinstance(value, float) for value in row)]
    float_rows.sort(
        key=lambda row: (
            hash(_mask_floats(row)),
            [v for v in row if isinstance(v, float)],
        )
    )
    return [value for row in float_rows for value in row if isinstance(value, float)]
