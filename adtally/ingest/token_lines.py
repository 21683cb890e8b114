"""Query prepared lines by field name without first loading them into a table.

Lines are tokenized, and field positions come from a header. Every function raises an error for a
field name that is missing from the header, before any data is read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.cells import is_broken, split_cells
from adtally.functions.evaluation import evaluate_once
from adtally.functions.names import strip_commas_and_quotes
from adtally.functions.tokens import keeps_its_places, split_tokens
from adtally.functions.values import month_of_text, strict_integer
from adtally.operators.filters import flag_in_list
from adtally.operators.joins import broadcast_if_small
from adtally.operators.ordering import with_row_number
from adtally.schema import COUNTERS, NAME_FIELDS, FieldNames
from adtally.sources.metadata import Header


def with_tokens(lines: DataFrame) -> DataFrame:
    """Tokenize each line into a ``tokens`` array column."""
    return lines.withColumn("tokens", evaluate_once(split_tokens(F.col("line"))))


def get_token(header: Header, *names: str) -> Column:
    """Return a field's token from ``with_tokens`` output, or null if there are too few tokens."""
    return F.get("tokens", header.position(*names))


def get_month_token(header: Header) -> Column:
    """Return the month prefix of the date token."""
    return month_of_text(get_token(header, "date"))


def select_fields(lines: DataFrame, header: Header, names: Sequence[str]) -> DataFrame:
    """Select ``file_id``, ``line_no``, ``month`` and the string values of the given fields."""
    fields = (get_token(header, name).alias(name) for name in names)
    month = get_month_token(header).alias("month")
    return with_tokens(lines).select("file_id", "line_no", month, *fields)


def with_field(lines: DataFrame, header: Header, name: str) -> DataFrame:
    """Add a ``field_value`` column with the string value of the given field."""
    return (
        with_tokens(lines)
        .withColumn("field_value", get_token(header, name))
        .drop("tokens")
    )


def filter_field(lines: DataFrame, header: Header, name: str, value: str) -> DataFrame:
    """Return the lines where the given field equals ``value``, compared as strings."""
    return (
        _prefilter_and_tokenize(lines, str(value))
        .where(get_token(header, name) == str(value))
        .drop("tokens")
    )


def filter_month(lines: DataFrame, header: Header, month: str) -> DataFrame:
    """Return the lines whose date starts with ``month`` (YYYY-MM)."""
    return (
        _prefilter_and_tokenize(lines, month)
        .where(get_month_token(header) == month)
        .drop("tokens")
    )


def flag_listed(
    lines: DataFrame, header: Header, name: str, lookup: DataFrame, flag_column: str
) -> DataFrame:
    """Add a boolean column indicating whether the given field's value is in ``lookup``."""
    value = get_token(header, name)
    lookup_values = broadcast_if_small(lookup.toDF("value").distinct())
    return flag_in_list(with_tokens(lines), flag_column, value, lookup_values).drop(
        "tokens"
    )


def get_distinct_values(
    lines: DataFrame, header: Header, names: Sequence[str]
) -> DataFrame:
    """Return each given field's distinct values, ranked by first appearance in ``seen_rank``."""
    return _rank_by_first_seen(lines, {name: get_token(header, name) for name in names})


def get_distinct_months(lines: DataFrame, header: Header) -> DataFrame:
    """Return the distinct months, ranked by first appearance in ``seen_rank``."""
    months = _rank_by_first_seen(lines, {"month": get_month_token(header)})
    return months.select(F.col("field_value").alias("month"), "seen_rank")


def sum_fields(lines: DataFrame, header: Header, fields: FieldNames) -> DataFrame:
    """Return one row per field with its integer ``total`` and counts of added and skipped lines."""
    parsed = with_tokens(lines).select(
        *(
            strict_integer(get_token(header, *names)).alias(field)
            for field, names in fields.items()
        )
    )
    aggregations = [
        F.struct(
            F.lit(field).alias("counter"),
            F.sum(field).alias("total"),
            F.count(field).alias("added_lines"),
            (F.count("*") - F.count(field)).alias("skipped_lines"),
        )
        for field in fields
    ]
    return parsed.agg(F.array(*aggregations).alias("sums")).select(F.inline("sums"))


def validate_tokens(lines: DataFrame, positions: Mapping[str, int]) -> DataFrame:
    """Tokenize and validate lines, adding ``month``, the name fields, the counters and ``fault``.

    ``positions`` maps report fields to token indexes. ``fault`` is null for a valid line, and
    otherwise ``width`` (too few tokens), ``date`` or ``number``.
    """
    values = {field: F.get("tokens", position) for field, position in positions.items()}
    typed_fields = F.struct(
        month_of_text(values["date"]).alias("month"),
        *(strict_integer(values[counter]).alias(counter) for counter in COUNTERS),
    )
    has_invalid_counter = F.expr(
        " OR ".join(f"typed.{counter} IS NULL" for counter in COUNTERS)
    )
    fault = (
        F.when(F.size("tokens") <= max(positions.values()), "width")
        .when(F.isnull("typed.month"), "date")
        .when(has_invalid_counter, "number")
    )
    name_columns = (values[field].alias(field) for field in NAME_FIELDS)
    parsed = with_tokens(lines).withColumn("typed", evaluate_once(typed_fields))
    return parsed.select(*lines.columns, *name_columns, "typed.*", fault.alias("fault"))


def find_token_mismatches(lines: DataFrame, header: Header) -> DataFrame:
    """Return parseable CSV lines whose tokens and cells differ, with the first mismatched field."""
    mismatches = F.zip_with(
        "cells",
        "tokens",
        lambda cell, token: ~strip_commas_and_quotes(cell).eqNullSafe(token),
    )
    parseable_lines = (
        lines.where(~keeps_its_places(F.col("line")))
        .withColumn("cells", evaluate_once(split_cells(F.col("line"))))
        .where(~is_broken(F.col("cells")))
    )
    return (
        with_tokens(parseable_lines)
        .withColumn(
            "first_index",
            evaluate_once((F.array_position(mismatches, True) - 1).cast("int")),
        )
        .where("first_index >= 0")
        .select(
            "file_id",
            "line_no",
            F.size("cells").alias("cell_count"),
            F.size("tokens").alias("token_count"),
            "first_index",
            F.get(F.lit(list(header.names)), "first_index").alias("field_name"),
        )
    )


def _prefilter_and_tokenize(lines: DataFrame, substring: str) -> DataFrame:
    """Tokenize only the lines in which a token could contain ``substring``."""
    return with_tokens(lines.where(strip_commas_and_quotes("line").contains(substring)))


def _rank_by_first_seen(lines: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    field_structs = [
        F.struct(F.lit(name).alias("field_name"), value.alias("field_value"))
        for name, value in values.items()
    ]
    # min() over a struct requires a sort-based aggregation. Pre-aggregate the minimum line number
    # per file to reduce the number of rows to sort.
    first_seen = (
        with_tokens(lines)
        .select("file_id", "line_no", F.inline(F.array(*field_structs)))
        .dropna(subset="field_value")
        .groupBy("field_name", "field_value", "file_id")
        .agg(F.min("line_no").alias("line_no"))
        .groupBy("field_name", "field_value")
        .agg(F.min(F.struct("file_id", "line_no")).alias("seen"))
    )
    return with_row_number(first_seen, "seen_rank", ["seen"], ["field_name"]).drop(
        "seen"
    )
