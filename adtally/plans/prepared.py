"""Plans that query the prepared files and the market file directly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.names import strip_commas_and_quotes
from adtally.ingest import market_list, token_lines
from adtally.ingest.line_numbers import get_lines_by_number
from adtally.ingest.questions import Question, run_line_query
from adtally.ingest.validation import is_valid_line
from adtally.operators.sampling import SAMPLE_SIZE, sample_exact
from adtally.plans import sql_parts as sql
from adtally.plans.inputs import (
    ad_rows,
    resolve_output_folder,
    load_header,
    prepared_lines,
)
from adtally.reports.snapshot import footprint_totals
from adtally.schema import COUNTERS, REPORT_FIELDS
from adtally.sources.lines import LineSet
from adtally.sources.metadata import MARKET_HEADER_FILE
from adtally.sources.sinks import (
    SUBSET_COLUMN,
    read_split,
    write_partitioned_by_flag,
    write_split_in_one_pass,
)
from adtally.sources.tables import Warehouse, read_table


def tokenize_report_lines(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Tokenize each prepared line the same way the snapshot report job does."""
    tokenized_df = token_lines.with_tokens(prepared_lines(spark, warehouse))
    return tokenized_df.select(
        "file_id", "line_no", F.size("tokens").alias("token_count"), "tokens"
    )


TOKENIZE_REPORT_LINES_SQL = f"""
SELECT file_id, line_no, len(tokens)::INT AS token_count, tokens FROM {sql.TOKENIZED_LINES}
"""


def fetch_nth_lines(
    spark: SparkSession,
    warehouse: Warehouse,
    numbers: Sequence[int] = (0, 1, 750, 5000, 99_999, 1_000_000, 50_000_000),
) -> DataFrame:
    """Fetch lines by their global line number in the dataset, for spot checks."""
    return get_lines_by_number(LineSet.of(prepared_lines(spark, warehouse)), numbers)


FETCH_NTH_LINES_SQL = """
SELECT row_number() OVER (ORDER BY file_id, line_no) AS n, file_id, line_no, line
FROM prepared_lines QUALIFY n IN (0, 1, 750, 5000, 99999, 1000000, 50000000)
"""


def sample_report_lines(
    spark: SparkSession, warehouse: Warehouse, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return a deterministic sample of exactly ``size`` lines from the whole dataset."""
    return sample_exact(prepared_lines(spark, warehouse), ["file_id", "line_no"], size)


def project_report_fields(
    spark: SparkSession,
    warehouse: Warehouse,
    fields: Sequence[str] = ("campaign", "site_dcm", "impressions"),
) -> DataFrame:
    """Select the month and the given fields from each line, as strings."""
    return token_lines.select_fields(
        prepared_lines(spark, warehouse), load_header(spark, warehouse), fields
    )


PROJECT_REPORT_FIELDS_SQL = f"""
SELECT file_id, line_no, {sql.MONTH_TOKEN} AS month, {sql.field("tokens", "campaign")} AS campaign,
    {sql.field("tokens", "site_dcm")} AS site_dcm,
    {sql.field("tokens", "impressions")} AS impressions
FROM {sql.TOKENIZED_LINES}
"""


def filter_by_field(
    spark: SparkSession,
    warehouse: Warehouse,
    field: str = "campaign",
    value: str = "Fiber TV Always On",
) -> DataFrame:
    """Return the lines where ``field`` equals ``value``."""
    return token_lines.filter_field(
        prepared_lines(spark, warehouse), load_header(spark, warehouse), field, value
    )


FILTER_BY_FIELD_SQL = f"""
SELECT file_id, line_no, line FROM {sql.TOKENIZED_LINES}
WHERE {sql.field("tokens", "campaign")} = 'Fiber TV Always On'
"""


def filter_lines_by_month(
    spark: SparkSession, warehouse: Warehouse, month: str = "2015-01"
) -> DataFrame:
    """Return the lines whose date starts with ``month``."""
    return token_lines.filter_month(
        prepared_lines(spark, warehouse), load_header(spark, warehouse), month
    )


FILTER_LINES_BY_MONTH_SQL = f"""
SELECT file_id, line_no, line FROM {sql.TOKENIZED_LINES} WHERE {sql.MONTH_TOKEN} = '2015-01'
"""


def flag_footprint_lines(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Flag whether each line's market is one of the digital markets in the market file."""
    footprint_df = market_list.build_footprint(
        read_table(spark, warehouse, "market_lines")
    )
    lines_df = prepared_lines(spark, warehouse)
    header = load_header(spark, warehouse)
    return token_lines.flag_listed(
        lines_df, header, REPORT_FIELDS["market"][0], footprint_df, "in_footprint"
    )


FLAG_FOOTPRINT_LINES_SQL = f"""
SELECT file_id, line_no, line,
    ({sql.field("tokens", sql.MARKET_NAME)} IN {sql.LISTED_FOOTPRINT}) IS TRUE AS in_footprint
FROM {sql.TOKENIZED_LINES}
"""


def partition_lines_by_list(
    spark: SparkSession,
    warehouse: Warehouse,
    field: str = "site_dcm",
    campaign: str = "Fiber TV Always On",
    values: Sequence[str] | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Write the lines partitioned by a ``listed`` flag and return both partitions.

    The flag is true when ``field`` is in ``values``, which defaults to the publishers of ``campaign``.
    """
    if values is None:
        campaign_df = ad_rows(spark, warehouse).where(F.col("campaign") == campaign)
        lookup_df = campaign_df.select(strip_commas_and_quotes("publisher"))
    else:
        lookup_df = spark.createDataFrame(
            [(str(value),) for value in values], "value string"
        )
    lines_df = prepared_lines(spark, warehouse)
    header = load_header(spark, warehouse)
    flagged_df = token_lines.flag_listed(lines_df, header, field, lookup_df, "listed")
    return write_partitioned_by_flag(
        flagged_df, "listed", resolve_output_folder(spark, folder)
    )


PARTITION_LINES_BY_LIST_SQL = f"""
SELECT file_id, line_no, line, ({sql.field("tokens", "site_dcm")} IN (
    SELECT {sql.bare("publisher")} FROM ad_rows WHERE campaign = 'Fiber TV Always On')
) IS TRUE AS listed
FROM {sql.TOKENIZED_LINES}
"""


def exclude_service_areas(
    spark: SparkSession,
    warehouse: Warehouse,
    markets: Sequence[str] = ("Harbor", "(Upper)"),
    states: Sequence[str] = ("/", "XE"),
) -> DataFrame:
    """Return each digital market's impressions and its footprint status after excluding areas by name."""
    market_lines_df = read_table(spark, warehouse, "market_lines")
    exclusions = market_list.Exclusions(markets, states)
    exclusion_counts_df = market_list.count_exclusions(
        market_lines_df, load_header(spark, warehouse, MARKET_HEADER_FILE), exclusions
    )
    (market_field,) = REPORT_FIELDS["market"]
    query = Question(group_by=[market_field], total=["impressions"])
    impressions_df = run_line_query(
        prepared_lines(spark, warehouse), load_header(spark, warehouse), query
    )
    return exclusion_counts_df.join(
        impressions_df.withColumnRenamed(market_field, "market"), "market", "left"
    ).select(
        *exclusion_counts_df.columns,
        F.coalesce("total_impressions", F.lit(0)).alias("impressions"),
    )


EXCLUDE_SERVICE_AREAS_SQL = f"""
WITH areas AS (
    SELECT market, (regexp_matches(market, 'Harbor|[(]Upper[)]')
        OR regexp_matches({sql.field("cells", "State")}, '/|XE')) IS TRUE AS is_excluded
    FROM (SELECT line_no, {sql.cells("line")} AS cells,
              {sql.header_names("markets_fields.csv")} AS names
          FROM market_lines)
    JOIN {sql.PARSED_MARKETS} USING (line_no) WHERE is_digital),
delivered AS (
    SELECT {sql.field("tokens", sql.MARKET_NAME)} AS market,
        sum({sql.try_parse_integer(sql.field("tokens", "impressions"))}) AS impressions
    FROM {sql.TOKENIZED_LINES} GROUP BY market)
SELECT market, count(*) AS areas, count(*) FILTER (is_excluded) AS excluded_areas,
    bool_or(NOT is_excluded) AS in_footprint, coalesce(max(impressions), 0)::BIGINT AS impressions
FROM areas LEFT JOIN delivered USING (market) GROUP BY market
"""


def line_footprint_metrics(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Compute the twelve summary metrics over lines that pass the snapshot report job's validation."""
    footprint_df = market_list.build_footprint(
        read_table(spark, warehouse, "market_lines")
    )
    positions = load_header(spark, warehouse).positions()
    validated_df = token_lines.validate_tokens(
        prepared_lines(spark, warehouse), positions
    )
    return footprint_totals(validated_df.where(is_valid_line()), footprint_df)


LINE_FOOTPRINT_METRICS_SQL = f"SELECT {sql.MEASURES} FROM {sql.VALID_TOKENIZED_LINES}"


def split_lines_by_field(
    spark: SparkSession,
    warehouse: Warehouse,
    field: str = "placement_cost_structure",
    folder: str | None = None,
) -> DataFrame:
    """Write one dataset per value of ``field``, then read each back and count its lines and source files."""
    header = load_header(spark, warehouse)
    lines_df = token_lines.with_field(prepared_lines(spark, warehouse), header, field)
    folder = resolve_output_folder(spark, folder)
    write_split_in_one_pass(lines_df, "field_value", folder)
    grouped = read_split(spark, folder, lines_df.schema).groupBy(
        SUBSET_COLUMN, "field_value"
    )
    return grouped.agg(
        F.count("*").alias("line_count"),
        F.count_distinct("file_id").alias("file_count"),
    ).drop(SUBSET_COLUMN)


SPLIT_LINES_BY_FIELD_SQL = f"""
SELECT {sql.field("tokens", sql.BUY_MODEL_NAME)} AS field_value, count(*) AS line_count,
    count(DISTINCT file_id) AS file_count
FROM {sql.TOKENIZED_LINES} GROUP BY field_value
"""


def distinct_field_values(
    spark: SparkSession,
    warehouse: Warehouse,
    fields: Sequence[str] = (
        "campaign",
        "site_dcm",
        "placement",
        "placement_cost_structure",
    ),
) -> DataFrame:
    """Return the distinct values of the given fields, ranked by first occurrence."""
    return token_lines.get_distinct_values(
        prepared_lines(spark, warehouse), load_header(spark, warehouse), fields
    )


DISTINCT_FIELD_VALUES_SQL = f"""
SELECT field_name, tokens[list_position(names, field_name)] AS field_value,
    row_number() OVER (PARTITION BY field_name ORDER BY min([file_id, line_no])) AS seen_rank
FROM (SELECT *, unnest(['campaign', 'site_dcm', 'placement', '{sql.BUY_MODEL_NAME}']) AS field_name
      FROM {sql.TOKENIZED_LINES})
WHERE field_value IS NOT NULL GROUP BY field_name, field_value
"""


def distinct_line_months(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return the distinct months in the prepared files, ranked in report order (first occurrence)."""
    return token_lines.get_distinct_months(
        prepared_lines(spark, warehouse), load_header(spark, warehouse)
    )


DISTINCT_LINE_MONTHS_SQL = f"""
SELECT {sql.MONTH_TOKEN} AS month, row_number() OVER (ORDER BY min([file_id, line_no])) AS seen_rank
FROM {sql.TOKENIZED_LINES} WHERE month IS NOT NULL GROUP BY month
"""


def sum_report_counters(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Sum each counter over all lines and count the lines skipped for missing or unparseable values."""
    counter_fields = {counter: REPORT_FIELDS[counter] for counter in COUNTERS}
    return token_lines.sum_fields(
        prepared_lines(spark, warehouse), load_header(spark, warehouse), counter_fields
    )


SUM_REPORT_COUNTERS_SQL = f"WITH lines AS {sql.TOKENIZED_LINES}" + " UNION ALL ".join(
    f"""
    SELECT '{counter}' AS counter, sum(number)::BIGINT AS total, count(number) AS added_lines,
        count(*) - count(number) AS skipped_lines
    FROM (SELECT {sql.try_parse_integer(sql.field("tokens", name))} AS number FROM lines)"""
    for counter, name in sql.COUNTER_NAMES.items()
)


def token_shift_audit(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Find lines whose tokens differ from their parsed CSV cells, with the first mismatched field."""
    return token_lines.find_token_mismatches(
        prepared_lines(spark, warehouse), load_header(spark, warehouse)
    )


TOKEN_SHIFT_AUDIT_SQL = f"""
WITH readings AS (SELECT *, {sql.cells("line")} AS cells FROM {sql.TOKENIZED_LINES}),
places AS (
    SELECT *, unnest(generate_series(1, greatest(len(cells), len(tokens)))) AS place
    FROM readings WHERE cells IS NOT NULL)
SELECT file_id, line_no, len(cells)::INT AS cell_count, len(tokens)::INT AS token_count,
    (place - 1)::INT AS first_index, names[place] AS field_name
FROM places WHERE coalesce({sql.bare("cells[place]")} <> tokens[place], true)
QUALIFY place = min(place) OVER (PARTITION BY file_id, line_no)
"""


def digital_markets(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return the market file's digital markets, which the snapshot report job uses as its footprint."""
    return market_list.get_distinct_markets(
        read_table(spark, warehouse, "market_lines")
    )


DIGITAL_MARKETS_SQL = f"""
SELECT market, row_number() OVER (ORDER BY min(line_no))::INT AS seen_rank
FROM {sql.PARSED_MARKETS} WHERE is_digital GROUP BY market
"""


def geo_values(
    spark: SparkSession,
    warehouse: Warehouse,
    geo_types: Sequence[str] = ("Region", "State", "DMA"),
) -> DataFrame:
    """Return the distinct values of the given market file columns, ranked by first occurrence."""
    market_lines_df = read_table(spark, warehouse, "market_lines")
    return market_list.get_distinct_areas(
        market_lines_df, load_header(spark, warehouse, MARKET_HEADER_FILE), geo_types
    )


GEO_VALUES_SQL = f"""
SELECT geo_type, cells[list_position(names, geo_type)] AS geo_value,
    row_number() OVER (PARTITION BY geo_type ORDER BY min(line_no))::INT AS seen_rank
FROM (SELECT line_no, {sql.cells("line")} AS cells, unnest(['Region', 'State', 'DMA']) AS geo_type,
          {sql.header_names("markets_fields.csv")} AS names
      FROM market_lines)
WHERE len(cells) = len(names) AND geo_value IS NOT NULL GROUP BY geo_type, geo_value
"""
