"""Run ad-hoc queries over prepared lines in a single pass."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.names import strip_commas_and_quotes
from adtally.functions.values import strict_integer
from adtally.ingest.token_lines import get_token, with_tokens
from adtally.sources.lines import read_text
from adtally.sources.metadata import Header, read_header


class Question(NamedTuple):
    """Filters, grouping fields and aggregations for a query. All attributes are optional.

    ``month`` is a date prefix, and ``where`` holds (field, value) equality filters, compared as
    strings. ``count`` lists the fields whose distinct values are counted, and ``total`` lists the
    fields whose integer values are summed.
    """

    month: str | None = None
    where: Sequence[tuple[str, str]] = ()
    group_by: Sequence[str] = ()
    count: Sequence[str] = ()
    total: Sequence[str] = ()


def query_folder(
    spark: SparkSession, data_folder: str, metadata_folder: str, query: Question
) -> DataFrame:
    """Apply ``run_line_query`` to plain and gzip files, using the header in ``fields.csv``."""
    header = read_header(spark, metadata_folder)
    return run_line_query(read_text(spark, data_folder).toDF("line"), header, query)


def run_line_query(lines: DataFrame, header: Header, query: Question) -> DataFrame:
    """Return ``line_count``, ``distinct_<field>``, ``total_<field>`` and ``faulty_lines`` by group.

    ``faulty_lines`` counts lines in which any summed field is not an integer. Referencing a field
    that is missing from the header raises an error.
    """
    conditions = [get_token(header, name) == str(value) for name, value in query.where]
    substrings = [str(value) for _, value in query.where]
    if query.month is not None:
        conditions.append(get_token(header, "date").startswith(query.month))
        substrings.append(query.month)
    # Prefilter by substring to avoid tokenizing lines that cannot match.
    prefilter = reduce(
        operator.and_,
        map(strip_commas_and_quotes("line").contains, substrings),
        F.lit(True),
    )
    measures = {name: strict_integer(get_token(header, name)) for name in query.total}
    is_invalid = reduce(operator.or_, map(F.isnull, measures.values()), F.lit(False))
    return (
        with_tokens(lines.where(prefilter))
        .where(reduce(operator.and_, conditions, F.lit(True)))
        .groupBy(*(get_token(header, name).alias(name) for name in query.group_by))
        .agg(
            F.count("*").alias("line_count"),
            *(
                F.count_distinct(get_token(header, n)).alias(f"distinct_{n}")
                for n in query.count
            ),
            *(
                F.sum(measure).alias(f"total_{name}")
                for name, measure in measures.items()
            ),
            F.count_if(is_invalid).alias("faulty_lines"),
        )
    )
