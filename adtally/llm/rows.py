"""Document keys, and helpers that isolate input columns from an operator's working columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sorting by these columns puts earlier documents first. Neither is ever null.
DOC_KEY = ["doc_order", "text_hash"]

_MAX_ID = (1 << 63) - 1


def doc_key() -> list[Column]:
    """Build the ``DOC_KEY`` columns from ``doc_id`` and ``text``."""
    return [
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_ID)).alias("doc_order"),
        F.xxhash64("text").alias("text_hash"),
    ]


def order_to_doc_id(doc_order: Column) -> Column:
    """Convert a ``doc_order`` back to its nullable ``doc_id``."""
    return F.nullif(doc_order, F.lit(_MAX_ID))


def wrap_rows(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Wrap each input row in a struct named ``row``, alongside the given working columns."""
    return df.select(F.struct("*").alias("row"), *columns)


def unwrap_rows(
    wrapped_df: DataFrame, *result_paths: str, **results: Column
) -> DataFrame:
    """Expand the ``row`` struct and add result columns, replacing same-named columns in place.

    ``result_paths`` lists working columns, or their nested fields, to output under their own names.
    """
    results = {path.rpartition(".")[2]: F.col(path) for path in result_paths} | results
    pending = {name.lower(): column.alias(name) for name, column in results.items()}
    result_names = set(pending)
    columns = []
    for name in wrapped_df.schema["row"].dataType.names:
        if name.lower() in pending:
            columns.append(pending.pop(name.lower()))
        elif name.lower() not in result_names:
            columns.append(F.col("row")[name].alias(name))
    return wrapped_df.select(*columns, *pending.values())


def join_doc_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Wrap the documents and left join ``results``, which has at most one row per ``DOC_KEY``.

    Uses a shuffle hash join built on ``results``, so the texts are shuffled but never sorted.
    """
    return wrap_rows(docs, *doc_key()).join(
        results.hint("shuffle_hash"), DOC_KEY, "left"
    )
