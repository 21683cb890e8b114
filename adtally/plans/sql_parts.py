"""Reusable DuckDB SQL fragments for the reference queries that define each plan's expected output.

The logic is implemented independently of the library so that it can be used to validate it.
"""


def bare(expr: str) -> str:
    """Strip commas and double quotes from a string expression."""
    return f"""regexp_replace({expr}, '[,"]', '', 'g')"""


def cells(line: str) -> str:
    """Parse a CSV line into a list, with null for empty fields. Malformed lines yield null."""
    field_pattern = '"(?:[^"]|"")*"|[^",][^,]*|'
    return f"""CASE WHEN regexp_full_match({line}, '(?:{field_pattern})(?:,(?:{field_pattern}))*') THEN [
        nullif(if(c[1] = '"', replace(c[2:-2], '""', '"'), c), '')
        FOR c IN regexp_extract_all({line} || ',', '({field_pattern}),', 1)] END"""


def try_parse_integer(expr: str, data_type: str = "INTEGER") -> str:
    """Parse an optionally signed integer, yielding null for invalid input."""
    return f"if(regexp_full_match({expr}, '[+-]?[0-9]+'), try_cast({expr} AS {data_type}), NULL)"


def try_parse_date(expr: str) -> str:
    """Parse a YYYY-MM-DD date, yielding null for invalid input."""
    well_formed = (
        rf"regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND {expr} >= '0001'"
    )
    return f"if({well_formed}, try_cast({expr} AS DATE), NULL)"


def sum_or_zero(expr: str, where: str = "true") -> str:
    """Sum an expression as BIGINT over the rows matching ``where``, defaulting to 0."""
    return f"coalesce(sum({expr}) FILTER ({where}), 0)::BIGINT"


def add_counters(*counters: str) -> str:
    """Add counter columns row-wise, treating null as 0."""
    return (
        "("
        + " + ".join(f"coalesce({counter}, 0)::BIGINT" for counter in counters)
        + ")"
    )


def with_month_and_footprint_flag(table: str = "ad_rows") -> str:
    """Build a subquery that adds ``month`` and the footprint flag ``inside`` to a table."""
    return f"(SELECT *, {MONTH} AS month, {IN_FOOTPRINT} AS inside FROM {table})"


def header_names(file_name: str = "fields.csv") -> str:
    """Build a subquery that returns the list of column names in a header file."""
    names = "string_split(rtrim(content, chr(13) || chr(10)), ',')"
    return f"(SELECT {names} FROM header_files WHERE file_name = '{file_name}')"


def field(values: str, name: str) -> str:
    """Look up a field in ``values`` by the first position of ``name`` in the ``names`` column."""
    return f"{values}[list_position(names, '{name}')]"


def validate_lines(table: str) -> str:
    """Parse lines with ``names`` and ``cells`` into typed fields and a ``fault`` error code."""
    required_fields = [
        "date",
        "campaign",
        BUY_MODEL_NAME,
        MARKET_NAME,
        *COUNTER_NAMES.values(),
    ]
    raw_counters = {
        counter: field("cells", name) for counter, name in COUNTER_NAMES.items()
    }
    parsed_counters = (
        try_parse_integer(f"replace({cell}, ',', '')") + f" AS {counter}"
        for counter, cell in raw_counters.items()
    )
    parse_failures = (
        f"({cell} IS NOT NULL AND {counter} IS NULL)"
        for counter, cell in raw_counters.items()
    )
    return f"""(
        SELECT file_id, line_no, line,
            {try_parse_date(field("cells", "date") + "[:10]")} AS report_date,
            {field("cells", "campaign")} AS campaign,
            {PUBLISHER_CELL} AS publisher,
            {field("cells", "placement")} AS placement,
            {field("cells", BUY_MODEL_NAME)} AS buy_model,
            {field("cells", MARKET_NAME)} AS market,
            {", ".join(parsed_counters)},
            CASE WHEN names IS NULL OR NOT list_has_all(names, {required_fields})
                    OR NOT list_has_any(names, ['site_dcm', 'site_dfa']) THEN 'header'
                WHEN cells IS NULL THEN 'quoting'
                WHEN len(cells) <> len(names) THEN 'width'
                WHEN report_date IS NULL THEN 'date'
                WHEN {" OR ".join(parse_failures)} THEN 'number' END AS fault
        FROM {table})"""


BUY_MODEL_NAME = "placement_cost_structure"
MARKET_NAME = "designated_market_area_dma"
COUNTER_NAMES = {
    "impressions": "impressions",
    "clicks": "clicks",
    "loopq_ct": "consumer_remarketing_fiber_tv_loopq_success_click_through_conversions",
    "loopq_vt": "consumer_remarketing_fiber_tv_loopq_success_view_through_conversions",
    "am_ct": "consumer_order_confirmation_fiber_tv_order_am_click_through_conversions",
    "am_vt": "consumer_order_confirmation_fiber_tv_order_am_view_through_conversions",
    "nc_ct": "consumer_order_confirmation_fiber_tv_order_nc_click_through_conversions",
    "nc_vt": "consumer_order_confirmation_fiber_tv_order_nc_view_through_conversions",
}
COUNTER_COLUMNS_SQL = ", ".join(COUNTER_NAMES)
PUBLISHER_CELL = """cells[
    coalesce(list_position(names, 'site_dcm'), list_position(names, 'site_dfa'))]"""

MONTH = "strftime(report_date, '%Y-%m')"
ORDERS = add_counters("am_ct", "am_vt", "nc_ct", "nc_vt")
QUALIFICATIONS = add_counters("loopq_ct", "loopq_vt")
FOOTPRINT = f"(SELECT {bare('dma')} FROM markets WHERE digital = 'Yes')"
IN_FOOTPRINT = f"coalesce({bare('market')} IN {FOOTPRINT}, false)"
MEASURES = ", ".join(
    f"{sum_or_zero(expr)} AS total_{name}, {sum_or_zero(expr, 'NOT inside')} AS out_{name}"
    for name, expr in {
        "imps": "impressions",
        "clks": "clicks",
        "cttvlqs": "loopq_ct",
        "vttvlqs": "loopq_vt",
        "cttvord": add_counters("am_ct", "nc_ct"),
        "vttvord": add_counters("am_vt", "nc_vt"),
    }.items()
)
IS_CURRENT = """row_number() OVER (
    PARTITION BY report_date, placement_id, market ORDER BY loaded_at DESC, row_id DESC) = 1"""
HAS_FACT_KEY = "report_date IS NOT NULL AND placement_id IS NOT NULL"

TOKENS = f"""[t FOR t IN flatten([
    if(contains(piece, '"'), [{bare("piece")}], string_split(piece, ','))
    FOR piece IN if(contains(line, '"'),
        string_split(replace(replace(line, ',"', ',^"'), '",', '"^,'), '^'), [line])])
    IF t <> '']"""
TOKENIZED_LINES = (
    f"(SELECT *, {TOKENS} AS tokens, {header_names()} AS names FROM prepared_lines)"
)
MONTH_TOKEN = f"""nullif(regexp_extract({field("tokens", "date")}, '^.{{7}}'), '')"""
PARSED_MARKETS = f"""(
    SELECT line_no, tokens[if(len(tokens) = 8, 5, 4)] AS market, tokens[-1] = 'Yes' AS is_digital
    FROM (SELECT line_no, {TOKENS} AS tokens FROM market_lines) WHERE len(tokens) >= 4)"""
LISTED_FOOTPRINT = f"(SELECT market FROM {PARSED_MARKETS} WHERE is_digital)"
_COUNTER_TOKENS = ", ".join(
    f"{try_parse_integer(field('tokens', name))} AS {counter}"
    for counter, name in COUNTER_NAMES.items()
)
VALID_TOKENIZED_LINES = f"""(
    SELECT *, market IN {LISTED_FOOTPRINT} AS inside
    FROM (SELECT {MONTH_TOKEN} AS month, {field("tokens", "campaign")} AS campaign,
              {field("tokens", "site_dcm")} AS publisher,
              {field("tokens", BUY_MODEL_NAME)} AS buy_model,
              {field("tokens", MARKET_NAME)} AS market, {_COUNTER_TOKENS}
          FROM {TOKENIZED_LINES})
    WHERE COLUMNS(*) IS NOT NULL)"""

_WHITE_SPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
HEADER_ROWS = f"""(
    SELECT file_id, titles, [
        lower(title).replace('.,', '_').replace(',', '_').replace('(', '').replace(')', '')
            .replace('%', 'percent').replace(' - ', '_').replace('-', '_').replace(' : ', '_')
            .replace(': ', ' ').replace('_:', ' ').replace('/', '_').replace(' ', '_')
            .trim({_WHITE_SPACE})
        FOR title IN titles] AS names
    FROM (SELECT file_id, {cells(f"rtrim(line, {_WHITE_SPACE})")} AS titles
          FROM report_lines WHERE line_no = 10))"""
BODY_LINES = """(
    SELECT * FROM report_lines
    QUALIFY line_no > 10 AND line_no < max(line_no) OVER (PARTITION BY file_id))"""
BODY_CELLS = f"""(
    SELECT *, {cells("line")} AS cells FROM {BODY_LINES} JOIN {HEADER_ROWS} USING (file_id))"""
LINES_WITH_VALIDATION = validate_lines(BODY_CELLS)
VALID_LINES = f"(SELECT * FROM {LINES_WITH_VALIDATION} WHERE fault IS NULL)"
ACCOUNTS = f"""(
    SELECT file_id, ({cells("line")})[2] AS account
    FROM report_lines WHERE line_no = 4 AND account IS NOT NULL)"""
