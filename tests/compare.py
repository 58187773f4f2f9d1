"""Helpers for comparing a DataFrame with a DuckDB query result, ignoring row order."""

import math

import duckdb
import pyarrow as pa

from orderlake.schemas import INPUT_TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names and rows match, ignoring row order.

    Floats are compared with a tolerance because summation order can differ.
    """
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]

    def sort_rows(table: pa.Table) -> list[dict]:
        def sort_key(row: dict) -> tuple:
            float_values = [
                -math.inf if row[name] is None else round(row[name], 5)
                for name in float_columns
            ]
            return [
                (row[name] is None, str(row[name])) for name in exact_columns
            ], float_values

        return sorted(table.to_pylist(), key=sort_key)

    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        exact_match = all(
            actual_row[name] == expected_row[name] for name in exact_columns
        )
        assert exact_match and all(
            _close(actual_row[n], expected_row[n]) for n in float_columns
        ), f"{actual_row}\n!=\n{expected_row}"


def _close(actual: float | None, expected: float | None) -> bool:
    if actual is None or expected is None:
        return actual is expected
    return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-9)
