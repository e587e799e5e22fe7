"""Helpers for comparing Spark results with DuckDB results on the same input data."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

# DuckDB-to-Spark type names, where they differ. DuckDB returns HUGEINT for integer sums.
_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "HUGEINT": "bigint",
    "TIMESTAMP": "timestamp_ntz",
}


def run_sql(
    data_dir: str | Path, sql: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run ``sql`` on ``data_dir`` in DuckDB and return (column, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')"
            )
        result = connection.sql(sql)
        types = (
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        )
        return list(zip(result.columns, types)), result.fetchall()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as tuples in a deterministic order."""
    return _sort_rows(tuple(row) for row in df.collect())


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that rows match as multisets: floats within a tolerance, other values exactly."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        matches = all(
            _values_match(a, b, tolerance)
            for a, b in zip(row, expected_row, strict=True)
        )
        assert matches, f"got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    df: DataFrame, data_dir: str | Path, sql: str, tolerance: float = 1e-9
) -> None:
    """Assert that schema and rows match the SQL result, where a null leading ID means any new ID."""
    expected_dtypes, expected = run_sql(data_dir, sql)
    actual = [tuple(row) for row in df.collect()]
    if df.columns[0] in ("id", "price_id"):
        ids = [row[0] for row in actual]
        assert len(set(ids)) == len(ids)
        max_existing_id = max((row[0] or 0 for row in expected), default=0)
        actual = [
            (row[0] if row[0] <= max_existing_id else None, *row[1:]) for row in actual
        ]
    assert_same_rows(actual, expected, tolerance)
    assert not [
        pair
        for pair in zip(df.dtypes, expected_dtypes, strict=True)
        if pair[0] != pair[1]
    ]


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def exact_values_first(row: Sequence) -> tuple:
        exact = [
            (i, v)
            for i, v in enumerate(row)
            if v is not None and not isinstance(v, float)
        ]
        return exact, repr(row)

    return sorted(map(tuple, rows), key=exact_values_first)


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-11, abs_tol=tolerance
        )
    return actual == expected and type(actual) is type(expected)
