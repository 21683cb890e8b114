"""Build a suffix array with longest common prefixes (LCP) over many sequences using DataFrames.

The input has one row per element: its non-negative ``symbol``, its ``position``, and the ``first``
position and ``end`` of its sequence. Positions are unique, and consecutive within a sequence. No
step holds more than one sequence in a group, regardless of symbol frequency.

*Prefix doubling* (Manber and Myers, 1993) assigns a rank, stored as ``name``, to the first 1, 2,
4, ... symbols of every suffix by sorting the rank pairs of the two halves. A sequence is excluded
from later rounds once its suffixes are fully ranked. Sorting suffixes by their rank lists then
gives lexicographic order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from adtally.operators.ordering import with_lag, with_running_total
from adtally.storage.scratch import materialize_to_scratch

_PAST_THE_END = -1


def suffix_array(symbols: DataFrame) -> DataFrame:
    """Return each suffix's ``position``, one-based ``index`` and ``lcp`` with the previous suffix.

    Ties are broken by position. ``symbols`` is read several times, so materialize it first.
    """
    prefix_ranks = F.sort_array(F.collect_list(F.struct("span", "name")))["name"]
    suffixes = (
        reduce(DataFrame.union, _name_prefixes(symbols))
        .groupBy("position", "end")
        .agg(
            prefix_ranks.alias("names"),
            F.min_by("name_before", "span").alias("symbol_before"),
        )
        .select(F.struct("names", "position", "end", "symbol_before").alias("suffix"))
    )
    return _with_lcp(
        materialize_to_scratch(_lcp_bounds(with_lag(suffixes, "suffix")), "sorted"),
        symbols,
    )


def lcp_intervals(suffixes: DataFrame, depths: Column) -> DataFrame:
    """Assign an ``interval`` ID to each run of adjacent suffixes with an LCP of at least ``depth``.

    Returns one row per suffix and entry in ``depths``. ``shared`` is the suffix's ``lcp``, or null
    if it starts the interval. Whether ``depths`` includes a given depth must depend only on the
    suffix's first ``depth`` symbols.
    """
    exploded = suffixes.withColumn("depth", F.explode(depths))
    is_interval_start = F.col("lcp") < F.col("depth")
    flagged = exploded.withColumns(
        {
            "opens": is_interval_start.cast("int"),
            "shared": F.when(~is_interval_start, F.col("lcp")),
        }
    )
    numbered = with_running_total(flagged, "opens", ["depth", "index"])
    return numbered.select(
        *suffixes.columns, "shared", F.col("running_total").alias("interval")
    )


def _along_sequence() -> WindowSpec:
    return Window.partitionBy("end").orderBy("position")


def _name_prefixes(symbols: DataFrame) -> Iterator[DataFrame]:
    """For each ``span``, yield the prefix rank (``name``) of suffixes longer than half the span."""
    length = F.col("end") - F.col("first")
    max_length = symbols.agg(F.max(length)).first()[0] or 0
    ranked = symbols.select("position", "first", "end", F.col("symbol").alias("name"))
    span = 1
    while True:
        neighbour_columns = {
            "name_before": (
                F.lag("name").over(_along_sequence()) if span == 1 else F.lit(0)
            ),
            "next_name": F.lead("name", span, _PAST_THE_END).over(_along_sequence()),
        }
        rank_pairs = materialize_to_scratch(
            ranked.withColumns(neighbour_columns), "prefixes"
        )
        active_suffixes = rank_pairs.where(F.col("end") - F.col("position") > span // 2)
        yield active_suffixes.select(
            "position", "end", F.lit(span).alias("span"), "name", "name_before"
        )
        if span >= max_length:
            return
        ranked = _rank_pairs(rank_pairs.where(length > span))
        span = 2 * span


def _rank_pairs(pairs: DataFrame) -> DataFrame:
    """Replace each ``(name, next_name)`` pair with its rank. Only distinct pairs are sorted."""
    pair_columns = ["name", "next_name"]
    ranks = pairs.select(pair_columns).distinct().orderBy(pair_columns)
    ranks = materialize_to_scratch(
        ranks.withColumn("rank", F.monotonically_increasing_id()), "ranks"
    )
    return pairs.join(ranks, pair_columns).select(
        "position", "first", "end", F.col("rank").alias("name")
    )


def _lcp_bounds(sorted_suffixes: DataFrame) -> DataFrame:
    """Bound each suffix's LCP with its predecessor (``other``) by counting matching prefix ranks.

    If the same symbol precedes both suffixes, the LCP is reducible: it follows from the value at the
    previous position, so ``high`` is set to ``low``. The irreducible values sum to O(n log n) symbols
    (Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array", 2009).
    """
    current = F.col("suffix")
    previous = F.col("previous")
    rank_matches = F.zip_with(
        current["names"], previous["names"], lambda a, b: a.eqNullSafe(b)
    )
    matching_levels = F.coalesce(
        F.array_position(F.array_append(rank_matches, False), False) - 1, F.lit(0)
    )
    mismatch_span = F.pow(2, matching_levels).cast("bigint")
    min_length = F.least(
        current["end"] - current["position"], previous["end"] - previous["position"]
    )
    low = F.least(F.shiftright(mismatch_span, 1), min_length)
    is_reducible = current["symbol_before"] == previous["symbol_before"]
    return sorted_suffixes.select(
        current["position"].alias("position"),
        current["end"].alias("end"),
        F.col("row_no").alias("index"),
        previous["position"].alias("other"),
        low.alias("low"),
        F.when(is_reducible, low)
        .otherwise(F.least(mismatch_span - 1, min_length))
        .alias("high"),
    )


def _with_lcp(bounds: DataFrame, symbols: DataFrame) -> DataFrame:
    """Resolve LCPs by comparing symbols between the bounds, then propagate along each sequence."""
    match_lengths = (
        bounds.where("low < high")
        .withColumn("offset", F.explode(F.sequence("low", F.col("high") - 1)))
        .selectExpr("*", "position + offset AS here", "other + offset AS there")
        .join(symbols.selectExpr("position AS here", "symbol AS own"), "here")
        .join(symbols.selectExpr("position AS there", "symbol AS others"), "there")
        .groupBy("position")
        .agg(F.expr("min(if(own = others, high, offset))").alias("matched"))
    )
    match_end = F.max(F.col("position") + F.coalesce("matched", "low")).over(
        _along_sequence()
    )
    return bounds.join(match_lengths, "position", "left").select(
        "position", "index", (match_end - F.col("position")).alias("lcp")
    )
