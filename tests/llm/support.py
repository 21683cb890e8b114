"""Synthetic corpus builders and shared assertions for the operator tests."""

import random
from collections import Counter

import duckdb
from pyspark.sql import functions as F

DOCS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally, plus names that require escaping.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "doc_order",
    "text_hash",
    "found",
    "cut",
    "spans",
    "reading",
    "size",
    "position",
    "count",
    "kept",
    "draw",
    "node",
    "block",
    "a.b",
    "with `ticks`",
)


def documents(spark, rows, num_partitions=3, schema=DOCS_SCHEMA):
    """Create a repartitioned DataFrame. Non-tuple rows use their zero-based index as the ID."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return spark.createDataFrame(rows, schema).repartition(num_partitions)


def generate_text(seed, num_words, vocab_size=5000):
    """Generate synthetic text by sampling uniformly from ``vocab_size`` distinct words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def collect_by_id(df, *columns, key="doc_id"):
    """Collect a dict mapping each unique ID to its column value, or a tuple for several columns."""
    rows = df.select(key, *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def assert_keeps_other_columns(operator, df, output_col):
    """Assert extra columns pass through with no effect, and a stale ``output_col`` is replaced."""
    baseline_df = operator(df)
    extra_cols = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in baseline_df.columns
    ]
    stale_cols = (
        [] if output_col in df.columns else [F.lit("stale").alias(output_col.upper())]
    )
    result_df = operator(
        df.select("*", *(F.lit(name).alias(name) for name in extra_cols), *stale_cols)
    )
    assert sorted(result_df.columns) == sorted([*baseline_df.columns, *extra_cols])
    result_rows = result_df.collect()
    assert result_rows and all(
        row[name] == name for row in result_rows for name in extra_cols
    )
    row_counts = Counter(
        repr([row[name] for name in baseline_df.columns]) for row in result_rows
    )
    assert row_counts == Counter(repr(list(row)) for row in baseline_df.collect())


def assert_handles_empty_input(operator, df):
    """Assert that empty input produces no rows and retains the input columns."""
    result_df = operator(df.sparkSession.createDataFrame([], df.schema))
    assert result_df.collect() == []
    assert set(df.columns) <= set(result_df.columns)


def assert_matches_corpus_sql(df, folder, sql):
    """Assert that ``df`` matches DuckDB's columns and rows for ``sql`` on the corpus tables."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "conversations"):
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        expected = connection.execute(sql)
        assert df.columns == [column[0] for column in expected.description]
        assert sorted(map(tuple, df.collect())) == sorted(expected.fetchall())
