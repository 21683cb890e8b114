"""Prevent repeated evaluation of expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expression: Column) -> Column:
    """Evaluate an expression once per row, however often it is referenced downstream.

    Catalyst pushes a filter through a projection by inlining the projected expression at every
    reference, so validating eight counters would split each line dozens of times. A generator
    blocks this pushdown. Use the result as a top-level column of a ``select``.
    """
    return F.explode(F.array(expression))
