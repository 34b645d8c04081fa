"""Run reference SQL in DuckDB over an export and compare the result with a job's output."""

import re
from collections import Counter

import duckdb
import pyarrow as pa

from tests.support.shops import SCHEMAS


def run_sql(statement: str, data_dir: str, **extra_tables: pa.Table) -> list[dict]:
    """Run `statement` and return its rows. It can query export tables and `extra_tables` by name."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        if re.search(rf"\b{name}\b", statement):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
    for name, table in extra_tables.items():
        connection.register(name, table)
    result = connection.sql(statement)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_matches_sql(actual: pa.Table, statement: str, data_dir: str) -> None:
    """Assert that columns and rows match the SQL result, ignoring row order and float round-off."""
    assert _to_row_counter(actual.to_pylist()) == _to_row_counter(
        run_sql(statement, data_dir)
    )


def _to_row_counter(rows: list[dict]) -> Counter:
    return Counter(
        tuple((name, _round_for_comparison(value)) for name, value in row.items())
        for row in rows
    )


def _round_for_comparison(value):
    """Round floats to 10 significant digits.

    The small relative offset keeps short binary fractions off exact rounding ties.
    """
    return f"{value * (1 + 1e-13):.9e}" if isinstance(value, float) else value
