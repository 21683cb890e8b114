"""Parse report lines into typed rows and tag each invalid line with its failure reason."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.cells import (
    cell_integer,
    cell_text,
    is_broken,
    is_empty,
    split_cells,
)
from adtally.functions.evaluation import evaluate_once
from adtally.functions.values import DATE_LENGTH, strict_date
from adtally.schema import COUNTERS, REPORT_FIELDS, FieldNames
from adtally.sources.metadata import Header

QUARANTINE_COLUMNS = ("file_id", "line_no", "fault", "line")


def validate_lines(
    lines: DataFrame, positions: Mapping[str, Column], width: Column
) -> DataFrame:
    """Parse and validate CSV lines, adding the typed fields, ``report_date`` and ``fault``.

    ``positions`` and ``width`` describe each line's header, so layouts may differ between lines.
    A null ``width`` indicates an invalid header. ``fault`` is null for a valid line, and otherwise
    names the first failed check: ``header``, ``quoting``, ``width``, ``date`` or ``number``. The
    typed fields of an invalid line are undefined.
    """
    cells = F.col("cells")
    raw_fields = {field: F.col(field) for field in positions}
    extracted = lines.withColumn(
        "cells", evaluate_once(split_cells(F.col("line")))
    ).select(
        *lines.columns,
        *(F.get(cells, position).alias(field) for field, position in positions.items()),
        F.when(width.isNull(), "header")
        .when(is_broken(cells), "quoting")
        .when(F.size(cells) != width, "width")
        .alias("fault"),
    )
    typed_fields = F.struct(
        strict_date(F.substring(cell_text(raw_fields["date"]), 1, DATE_LENGTH)).alias(
            "report_date"
        ),
        *(cell_integer(raw_fields[counter]).alias(counter) for counter in COUNTERS),
    )
    parse_failures = (
        F.isnull(f"typed.{counter}") & ~is_empty(raw_fields[counter])
        for counter in COUNTERS
    )
    value_fault = F.when(F.isnull("typed.report_date"), "date").when(
        reduce(operator.or_, parse_failures), "number"
    )
    text_fields = [
        field for field in positions if field != "date" and field not in COUNTERS
    ]
    return extracted.withColumn("typed", evaluate_once(typed_fields)).select(
        *lines.columns,
        *(cell_text(raw_fields[field]).alias(field) for field in text_fields),
        "typed.*",
        F.coalesce("fault", value_fault).alias("fault"),
    )


def validate_with_header(
    lines: DataFrame, header: Header, fields: FieldNames = REPORT_FIELDS
) -> DataFrame:
    """Apply ``validate_lines`` to headerless lines that share a single header file."""
    positions = {
        field: F.lit(position) for field, position in header.positions(fields).items()
    }
    return validate_lines(lines, positions, F.lit(len(header.names)))


def is_valid_line() -> Column:
    """Return a predicate that is true for lines that passed validation."""
    return F.isnull("fault")
