"""Parse the market file, a manually maintained headerless list of service areas and digital flags."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.cells import cell_text, is_broken, split_cells, get_cell_text
from adtally.functions.evaluation import evaluate_once
from adtally.ingest.token_lines import with_tokens
from adtally.sources.metadata import (
    MARKET_HEADER_FILE,
    Header,
    read_header,
    read_market_lines,
    read_market_text,
)

DIGITAL_FLAG = "Yes"

# Maps each market table column to its name in the header file.
MARKET_FIELDS = {
    "area_code": ("Code",),
    "region_name": ("Region",),
    "state_code": ("State",),
    "district": ("District",),
    "dma": ("DMA",),
    "hub": ("Hub",),
    "tier": ("Tier",),
    "digital": ("Digital",),
}

# A complete line has eight tokens, and the market is the fifth. The preceding district field is
# often empty, so for any other token count the market is assumed to be shifted left by one.
COMPLETE_LINE_TOKENS = 8
MARKET_TOKEN = 4


class Exclusions(NamedTuple):
    """Case-sensitive substrings that exclude a service area when found in its market or state."""

    markets: Sequence[str] = ()
    states: Sequence[str] = ()


def read_footprint(
    spark: SparkSession, metadata_folder: str, exclusions: Exclusions = Exclusions()
) -> DataFrame:
    """Read the footprint (see ``build_footprint``), omitting markets with all areas excluded."""
    header = (
        read_header(spark, metadata_folder, MARKET_HEADER_FILE)
        if exclusions.states
        else None
    )
    areas = _mark_excluded(read_market_text(spark, metadata_folder), header, exclusions)
    return areas.where("NOT is_excluded").select("market")


def count_exclusions(
    lines: DataFrame, header: Header, exclusions: Exclusions
) -> DataFrame:
    """Return ``areas``, ``excluded_areas`` and the ``in_footprint`` flag per digital market."""
    by_market = _mark_excluded(lines, header, exclusions).groupBy("market")
    return by_market.agg(
        F.count("*").alias("areas"),
        F.count_if("is_excluded").alias("excluded_areas"),
        (~F.bool_and("is_excluded")).alias("in_footprint"),
    )


def read_market_table(spark: SparkSession, metadata_folder: str) -> DataFrame:
    """Read the market file's well-formed lines as a lookup table for batch or streaming joins."""
    header = read_header(spark, metadata_folder, MARKET_HEADER_FILE)
    parsed = parse_market_lines(read_market_text(spark, metadata_folder), header)
    return parsed.where("well_formed").drop("well_formed")


def audit_market_file(spark: SparkSession, metadata_folder: str) -> DataFrame:
    """Parse every market file line, keeping ``line_no`` so that malformed lines can be fixed."""
    header = read_header(spark, metadata_folder, MARKET_HEADER_FILE)
    return parse_market_lines(read_market_lines(spark, metadata_folder), header)


def parse_market_lines(lines: DataFrame, header: Header) -> DataFrame:
    """Parse lines into the market table columns, which are null when ``well_formed`` is false."""
    columns = (
        F.when(F.col("well_formed"), cell_text(F.get("cells", position))).alias(column)
        for column, position in header.positions(MARKET_FIELDS).items()
    )
    return (
        _with_cells(lines, header)
        .select(*lines.columns, *columns, "well_formed")
        .drop("line")
    )


def get_distinct_areas(
    lines: DataFrame, header: Header, geo_types: Sequence[str]
) -> DataFrame:
    """Return each given column's distinct values, ranked by first appearance in ``seen_rank``."""
    geo_structs = [
        F.struct(
            F.lit(name).alias("geo_type"),
            cell_text(F.get("cells", header.position(name))).alias("geo_value"),
        )
        for name in geo_types
    ]
    areas = _with_cells(lines, header).where("well_formed")
    geo_values = areas.select("line_no", F.inline(F.array(*geo_structs)))
    return _rank_by_first_seen(geo_values.dropna(), "geo_value", ["geo_type"])


def extract_markets(lines: DataFrame, digital_only: bool = True) -> DataFrame:
    """Add a ``market`` column from each line's tokens, dropping lines without a market."""
    tokenized = with_tokens(lines)
    if digital_only:
        tokenized = tokenized.where(
            F.try_element_at("tokens", F.lit(-1)) == DIGITAL_FLAG
        )
    is_complete = F.size("tokens") == COMPLETE_LINE_TOKENS
    market = F.get(
        "tokens", F.when(is_complete, MARKET_TOKEN).otherwise(MARKET_TOKEN - 1)
    )
    return tokenized.withColumn("market", market).dropna(subset="market").drop("tokens")


def build_footprint(lines: DataFrame) -> DataFrame:
    """Return the market file's digital footprint as a single column of market names."""
    return extract_markets(lines).select("market")


def get_distinct_markets(lines: DataFrame, digital_only: bool = True) -> DataFrame:
    """Return the distinct markets, ranked by first appearance in ``seen_rank``."""
    return _rank_by_first_seen(extract_markets(lines, digital_only), "market")


def _mark_excluded(
    lines: DataFrame, header: Header | None, exclusions: Exclusions
) -> DataFrame:
    def contains_any(column: Column, substrings: Sequence[str]) -> Column:
        has_match = F.exists(
            F.lit(list(substrings)).cast("array<string>"),
            lambda text: column.contains(text),
        )
        return F.coalesce(has_match, F.lit(False))

    is_excluded = contains_any(F.col("market"), exclusions.markets)
    if exclusions.states:
        state = get_cell_text(
            split_cells(F.col("line")), header.position(*MARKET_FIELDS["state_code"])
        )
        is_excluded |= contains_any(state, exclusions.states)
    return extract_markets(lines).withColumn("is_excluded", is_excluded)


def _with_cells(lines: DataFrame, header: Header) -> DataFrame:
    is_well_formed = ~is_broken(F.col("cells")) & (F.size("cells") == len(header.names))
    parsed = lines.withColumn("cells", evaluate_once(split_cells(F.col("line"))))
    return parsed.withColumn("well_formed", is_well_formed)


def _rank_by_first_seen(
    df: DataFrame, column: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Rank distinct values by first appearance. One window suffices for this small, manual list."""
    rank = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(F.min("line_no"))
    )
    return df.groupBy(*partition_by, column).agg(rank.alias("seen_rank"))
