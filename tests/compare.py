"""Helpers for comparing job output with expected rows, ignoring row order."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa


def collect_rows(df):
    """Collect a DataFrame as a list of tuples with timezone-aware timestamps."""
    return table_rows(df.toArrow())


def table_rows(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected):
    """Assert rows match in any order: decimals and fractions exactly, floats to 12 significant digits."""

    def count_rows(rows):
        return Counter(
            tuple(
                f"{value:.12g}" if isinstance(value, float) else value for value in row
            )
            for row in rows
        )

    actual_counts = count_rows(actual)
    expected_counts = count_rows(expected)
    extra = sorted(actual_counts - expected_counts, key=str)
    missing = sorted(expected_counts - actual_counts, key=str)
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} unexpected rows, such as {extra[:2]}; "
            f"{len(missing)} missing rows, such as {missing[:2]}"
        )


def run_duckdb_query(query, data_dir):
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect(config={"threads": 1}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(query))
