"""Compare results with each other or with a DuckDB reference query, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir` and return the result."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats within a tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def assert_same_as_sql(result: pa.Table, sql: str, data_dir: str) -> list[str]:
    """Assert that values and types match for the query's columns, and return the column names."""
    expected = run_sql(sql, data_dir)
    actual = result.select(expected.column_names)
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema}\n{expected.schema}"
    assert_same_rows(to_tuples(actual), to_tuples(expected))
    return expected.column_names


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> list[str]:
    return [repr(value) for value in row if not isinstance(value, float)]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted
