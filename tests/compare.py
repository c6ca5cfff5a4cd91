"""Helpers for comparing Spark results against reference SQL run in DuckDB."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.awkward import SCHEMAS


def run_sql(sql: str, data_dir: str, **named_dfs: DataFrame) -> pa.Table:
    """Run `sql` in DuckDB over the tables in `data_dir` and the named Spark DataFrames."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        for name, df in named_dfs.items():
            conn.register(name, df.toArrow())
        return pa.table(conn.sql(sql))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows match the SQL result, and return the row count."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"
    return actual.num_rows


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return got == wanted
