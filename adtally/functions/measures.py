"""Sums of report counters. Nulls are treated as 0, and all arithmetic is 64-bit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtally.schema import MEASURES


def add_counters(*counters: str) -> Column:
    """Return the row-wise sum of the named counters."""
    return F.expr(" + ".join(f"coalesce(`{counter}`, 0L)" for counter in counters))


def total(*counters: str, where: Column | None = None) -> Column:
    """Sum the named counters over a group, optionally filtered by ``where``."""
    row_total = add_counters(*counters)
    return F.sum(row_total if where is None else F.when(where, row_total).otherwise(0))


def total_cost(where: Column | None = None) -> Column:
    """Sum the exact media cost over a group, optionally filtered by ``where``."""
    cost = F.col("media_cost") if where is None else F.when(where, F.col("media_cost"))
    return F.coalesce(F.sum(cost), F.lit(0))


def count_where(condition: Column) -> Column:
    """Count the rows in a group that satisfy the condition."""
    return F.count(F.when(condition, True))


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [total(column).alias(column) for column in columns]


def footprint_sums() -> list[Column]:
    """Return total and out-of-footprint sums for each measure. Requires ``in_footprint``."""
    out_of_footprint = ~F.col("in_footprint")
    return [
        total(*counters, where=where).alias(f"{prefix}_{measure}")
        for measure, counters in MEASURES.items()
        for prefix, where in (("total", None), ("out", out_of_footprint))
    ]
