"""Helpers for comparing Spark results with DuckDB results or Python rows, ignoring row order."""

import math
from pathlib import Path

import duckdb


def duckdb_result(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a query over a directory of Parquet tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for file in Path(tables_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for found, wanted in zip(actual, expected, strict=False):
        assert len(found) == len(wanted) and all(
            map(_values_equal, found, wanted)
        ), f"{found} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql_result(
    result_df, sql: str, tables_dir: str, ignored_columns=()
) -> None:
    """Assert that the DataFrame matches the query result, ignoring columns SQL cannot reproduce."""
    columns, rows = duckdb_result(sql, tables_dir)
    actual_df = result_df.drop(*ignored_columns) if ignored_columns else result_df
    assert actual_df.columns == columns, f"{actual_df.columns} != {columns}"
    assert_same_rows(actual_df.collect(), rows)


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _values_equal(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(found) is type(wanted) and found == wanted
