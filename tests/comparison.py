"""Helpers for comparing job output with DuckDB reference results computed from the same source tables."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from playmart.sources.application import SOURCE_SCHEMAS


def connect(source_dir: Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_SCHEMAS:
        connection.read_parquet(f"{source_dir}/{name}.parquet").create_view(name)
    return connection


def query(source_dir: Path, sql: str) -> pa.Table:
    with connect(source_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def row_counts(table: pa.Table) -> Counter:
    """Count the occurrences of each row, rounding floats to nine decimal places."""
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def assert_same_table(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, column types and rows match, ignoring row order."""
    actual = actual_df.toArrow()
    columns, expected_columns = (
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    )
    assert columns == expected_columns, f"{columns} differs from {expected_columns}"
    actual_counts = row_counts(actual)
    expected_counts = row_counts(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:3]}, missing: {missing[:3]}"
