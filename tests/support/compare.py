"""Helpers to inspect DataFrames and query plans, and to compare results with DuckDB."""

from collections import Counter
from contextlib import redirect_stdout
from io import StringIO

import duckdb

from adtally.sources.tables import SCHEMAS


def collect_sorted_rows(df, *columns):
    """Collect rows as sorted tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_sorted_values(df, column):
    """Collect the sorted values of one column, nulls first."""
    return [value for (value,) in collect_sorted_rows(df, column)]


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def run_sql(warehouse, sql):
    """Run SQL on the warehouse tables with DuckDB and return the rows as a list of dicts."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{warehouse}/{table}.parquet").create_view(table)
        result = connection.execute(sql)
        columns = [column[0] for column in result.description]
        return [dict(zip(columns, row)) for row in result.fetchall()]


def assert_matches_sql(df, warehouse, sql):
    """Assert ``df`` has the SQL result's columns and multiset of rows. Return the row count."""
    actual = Counter(_normalize_row(row.asDict()) for row in df.collect())
    expected = Counter(map(_normalize_row, run_sql(warehouse, sql)))
    unexpected = list(actual - expected)[:3]
    missing = list(expected - actual)[:3]
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}\nmissing: {missing}"
    return actual.total()


def _normalize_row(row):
    def normalize_value(value):
        if isinstance(value, float):
            return float(f"{value:.11g}")
        return tuple(value) if isinstance(value, list) else value

    return tuple((column, normalize_value(value)) for column, value in row.items())
