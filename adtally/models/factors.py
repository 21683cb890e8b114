"""A multiplicative model of counts: events = exposure times one factor per dimension.

The model uses iterative proportional fitting: each dimension's factors are updated in turn so that
its expected event totals match the observed totals. Factors are stored as DataFrames and applied
with joins, so high-cardinality dimensions are supported.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.operators.joins import join_null_safe, choose_join_strategy
from adtally.storage.scratch import materialize_to_scratch


class FactorModel:
    """Fit factors to ``cells_df``, which has the dimension columns, ``events`` and ``exposure``.

    ``prior_events`` is a pseudo-count added to both expected and observed events, which shrinks
    the factors of rare values toward 1. Null is treated as its own category.
    """

    def __init__(
        self, cells_df: DataFrame, dimensions: Sequence[str], prior_events: float = 0.0
    ):
        self._cells = cells_df
        self._dimensions = dimensions
        self._prior = prior_events
        self._factors: dict[str, DataFrame] = {}
        self._strategies: dict[str, str] = {}

    def sweep(self) -> None:
        """Refit every dimension once."""
        for dimension in self._dimensions:
            self._factors.pop(dimension, None)
            ratio = F.try_divide(
                F.sum("events") + self._prior, F.sum("expected") + self._prior
            )
            factor = F.coalesce(ratio, F.lit(0.0)).alias(f"{dimension}_factor")
            grouped = self.predict(self._cells).groupBy(dimension)
            factors_df = materialize_to_scratch(grouped.agg(factor), "factors")
            # A dimension has the same values in every sweep, so choose its join strategy once.
            if dimension not in self._strategies:
                self._strategies[dimension] = choose_join_strategy(factors_df)
            self._factors[dimension] = factors_df.hint(self._strategies[dimension])

    def settle(self, tolerance: float, max_sweeps: int) -> None:
        """Sweep until the relative change in expected events is within ``tolerance``.

        Raises ``RuntimeError`` if the fit does not converge in ``max_sweeps``.
        """
        total_change = F.sum(F.abs(F.col("expected") - F.col("before")))
        for _ in range(max_sweeps):
            previous_df = self.predict(self._cells).selectExpr(
                *self._cells.columns, "expected AS before"
            )
            self.sweep()
            if (
                not self.predict(previous_df)
                .agg(total_change > tolerance * F.sum("expected"))
                .first()[0]
            ):
                return
        raise RuntimeError(f"the factors did not settle in {max_sweeps} sweeps")

    def predict(self, cells_df: DataFrame) -> DataFrame:
        """Add ``<dimension>_factor`` columns (null for unseen values) and ``expected`` events."""
        for dimension, factors_df in self._factors.items():
            cells_df = join_null_safe(cells_df, factors_df, [dimension], "left")
        expected = math.prod(map(_factor, self._factors), start=F.col("exposure"))
        return cells_df.withColumn("expected", expected)

    def is_balanced(self, dimension: str, rel_tol: float, abs_tol: float) -> bool:
        """Return whether each value's expected and observed events match within either tolerance."""
        events = F.sum("events")
        exceeds_tolerance = F.abs(F.sum("expected") - events) > F.greatest(
            events * rel_tol, F.lit(abs_tol)
        )
        checks_df = (
            self.predict(self._cells)
            .groupBy(dimension)
            .agg(exceeds_tolerance.alias("off"))
        )
        return checks_df.where("off").isEmpty()


def _factor(dimension: str) -> Column:
    return F.coalesce(f"{dimension}_factor", F.lit(1.0))
