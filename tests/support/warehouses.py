"""Synthetic test warehouses with deliberately malformed data."""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from adtally.schema import COUNTERS
from adtally.sources.tables import SCHEMAS
from tests.support.builders import (
    FIELD_NAMES,
    COLUMN_HEADERS,
    make_download,
    make_line_rows,
)

INT_MAX = 2**31 - 1

EDGE_CASE_NAMES = [
    *(None, "", " ", "null", "a/b=c%d", "tab\there", 'say "hi", ok', "$1 back\\"),
    *("\0zero", "\N{BYTE ORDER MARK}marked", "next\x85line\N{LINE SEPARATOR}"),
    # These two sort in opposite orders by code point and by UTF-16 code unit.
    *("\N{FULLWIDTH TILDE}", "\N{TELEVISION}"),
]
CAMPAIGNS = [
    "Fiber TV Always On",
    "fiber tv always on",
    "Fiber TV Always On ",
    "Été",
    "x" * 400,
]
PUBLISHERS = [
    "Quorvale Network, Inc.",
    "QUORVALE NETWORK, INC. ",
    "Télé",
    "TÉLÉ",
    "Up^Down",
]
BUY_MODELS = ["CPM", "cpm", "CPC"]
MARKETS = [
    "Alpha, AA",
    "Alpha AA",
    '"Alpha, AA"',
    "ALPHA AA",
    "Beta",
    "Betta",
    "Gamma",
    "Far Away",
]
NUMBER_CELLS = [
    "",
    "+5",
    "-3",
    "007",
    " 1",
    "1 ",
    "1.0",
    "1e3",
    "-",
    "٣",
    "2147483648",
    '",1,"',
]
DATE_CELLS = [
    *("", "2015-02-30", "2015-1-5", "2015", "01/05/2015"),
    *("2015-01-05 10:00", "2015-01-057", "0001-01-01", "1582-10-10", "9999-12-31"),
]

HEADER_FILES = [
    ("fields.csv", ",".join(["placement", *reversed(FIELD_NAMES)]) + "\r"),
    ("markets_fields.csv", "Code,State,Region,District,DMA,Hub,Tier,Digital\n"),
]
MARKET_LINES = [
    '1,AA,East,North,"Alpha, AA",Hub,A,Yes',
    "2,BB,East,,Gamma,Hub,A,Yes",
    "2,BB,East,,Gamma,Hub,A,Yes",
    "3,BB/AA,West,South,Beta,Hub,B,No",
    "4,,West,,Shifted,Hub,B,Yes",
    "5,CC,West,South,Far Away,Hub,B,Yes ",
    '6,CC,West,South,"Open,Hub,B,Yes',
    "7,Yes",
    "",
]
MARKET_ROWS = [
    ("1", "East", "AA", None, "Alpha, AA", "Hub", "A", "Yes"),
    ("1", "East", "AA", None, "Alpha, AA", "Hub", "A", "Yes"),
    ("2", "Centre", "BB", "North", "Alpha AA", "Hub", "A", "No"),
    ("3", "West", "CC", None, "Beta", None, None, "Yes"),
    ("4", "West", "BB", None, "Beta", None, None, "Planned"),
    ("5", None, "DD", None, "Gamma", None, None, "yes"),
    ("6", "West", "DD", None, None, None, None, "Yes"),
    (None,) * 8,
]


def write_empty_warehouse(folder):
    """Write a warehouse in which only ``header_files`` has rows, and return the folder."""
    return _write_tables(folder, {"header_files": HEADER_FILES})


def write_edge_case_warehouse(folder, seed=0):
    """Write small tables with nulls, ties, duplicates and malformed lines, and return the folder."""
    rng = random.Random(seed)
    downloads = _generate_downloads(rng)
    prepared_files = {
        file_id: [
            _generate_body_line(
                rng, [len(COLUMN_HEADERS), *reversed(range(len(COLUMN_HEADERS)))]
            )
            for _ in range(line_count)
        ]
        for file_id, line_count in {100: 700, 9: 1, 20: 150}.items()
    }
    report_file_ids = [file_id for file_id in downloads if file_id != 3] + [999]
    tables = {
        "ad_rows": _generate_ad_rows(rng),
        "report_lines": make_line_rows(downloads),
        "report_files": [
            (
                file_id,
                "same name.csv",
                datetime(2014, 12, 30) + timedelta(rng.randrange(4)),
            )
            for file_id in report_file_ids
        ],
        "prepared_lines": make_line_rows(prepared_files),
        "header_files": HEADER_FILES,
        "market_lines": list(enumerate(MARKET_LINES, start=1)),
        "markets": MARKET_ROWS,
    }
    return _write_tables(
        folder, {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
    )


def _write_tables(folder, tables):
    with duckdb.connect() as connection:
        for name, columns in SCHEMAS.items():
            connection.execute(f"CREATE TABLE {name} ({columns.replace('_ntz', '')})")
            schema = pa.table(connection.table(name)).schema
            rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
            pq.write_table(
                pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet"
            )
    return str(folder)


def _pick_default_or_edge_case(rng, default, edge_cases, edge_case_rate=0.1):
    return rng.choice(edge_cases) if rng.random() < edge_case_rate else default


def _pick_skewed_name(rng, names):
    """Pick a name, choosing the first about half the time to create a hot key."""
    return _pick_default_or_edge_case(
        rng, _pick_default_or_edge_case(rng, names[0], names, 0.6), EDGE_CASE_NAMES
    )


def _generate_ad_rows(rng):
    rows = []
    for row_id in rng.sample(range(-50, 5000), 1500):
        report_date = date(2014, 11, 20) + timedelta(rng.randrange(90))
        lag = timedelta(
            _pick_default_or_edge_case(rng, 1, [-2, 0, 7, 8, 45], 0.3),
            hours=rng.choice([0, 23]),
        )
        impressions = _pick_default_or_edge_case(
            rng, rng.randrange(9000), [None, 0, -40, -9000, INT_MAX]
        )
        other_counters = [
            _pick_default_or_edge_case(rng, rng.randrange(4), [None, -1, INT_MAX], 0.03)
            for _ in COUNTERS[1:]
        ]
        publisher = _pick_skewed_name(rng, PUBLISHERS)
        row = (
            row_id,
            datetime.combine(report_date, time()) + lag,
            _pick_default_or_edge_case(rng, report_date, [None], 0.03),
            _pick_skewed_name(rng, CAMPAIGNS),
            _pick_default_or_edge_case(
                rng, len(publisher or "") + rng.randrange(2), [None]
            ),
            publisher,
            _pick_default_or_edge_case(
                rng, rng.randrange(3), [None, *range(3, 12)], 0.3
            ),
            _pick_skewed_name(rng, ["Banner", "banner "]),
            _pick_skewed_name(rng, BUY_MODELS),
            _pick_skewed_name(rng, MARKETS),
            impressions,
            *other_counters,
            _pick_default_or_edge_case(
                rng, Decimal(rng.randrange(-500, 9000)) / 100, [None]
            ),
        )
        rows += [row] * _pick_default_or_edge_case(rng, 1, [2, 3])
    return rows


def _format_csv_cell(text, quote_all=False):
    text = text or ""
    needs_quotes = quote_all or "," in text or '"' in text
    return '"' + text.replace('"', '""') + '"' if needs_quotes else text


def _generate_body_line(rng, column_order, quote_all=False):
    """Generate a CSV data line, which may be malformed.

    ``column_order`` indexes into the ``COLUMN_HEADERS`` fields followed by a placement field.
    """
    report_date = date(2014, 12, 28) + timedelta(rng.randrange(8))
    names = [
        _pick_skewed_name(rng, candidates)
        for candidates in (CAMPAIGNS, PUBLISHERS, BUY_MODELS, MARKETS)
    ]
    numbers = [f"{rng.choice([0, 1, 12, 4321, INT_MAX]):,}" for _ in COUNTERS]
    cells = [
        _format_csv_cell(
            _pick_default_or_edge_case(rng, report_date.isoformat(), DATE_CELLS),
            quote_all,
        ),
        *(_format_csv_cell(name, quote_all) for name in names),
        *(
            _pick_default_or_edge_case(
                rng, _format_csv_cell(number, quote_all), NUMBER_CELLS, 0.03
            )
            for number in numbers
        ),
        _pick_default_or_edge_case(
            rng, "Banner", ['10" tablet', '"open', '"closed"early', '"a,""b"",c"']
        ),
    ]
    line = ",".join(cells[index] for index in column_order)
    return _pick_default_or_edge_case(
        rng,
        line,
        ["", line + ",", line[: rng.randrange(len(line))], ",".join(COLUMN_HEADERS)],
    )


def _generate_downloads(rng):
    headers = [*COLUMN_HEADERS, "Placement"]
    layouts = [
        headers,
        [header.upper() for header in headers],
        [header.replace("DCM", "DFA") for header in headers],
        [*COLUMN_HEADERS, ""],
        [*COLUMN_HEADERS, "Site (DFA)"],
        [*COLUMN_HEADERS, "Cost, Net. (%) - A/B\t"],
        [*COLUMN_HEADERS, "CAMPAIGN"],
        [header.replace("Clicks", "Taps") for header in headers],
    ]
    files = {}
    for file_id, layout in enumerate(layouts * 3):
        column_order, quote_all = (
            rng.sample(range(len(layout)), len(layout)),
            rng.random() < 0.3,
        )
        start_date = date(2015, 1, 1) + timedelta(rng.randrange(60))
        period = f"{start_date},{start_date + timedelta(rng.randrange(-1, 9))}"
        files[file_id] = make_download(
            [
                _generate_body_line(rng, column_order, quote_all)
                for _ in range(rng.choice([0, 1, 20, 150]))
            ],
            [_format_csv_cell(layout[index], quote_all) for index in column_order],
            account=_pick_default_or_edge_case(
                rng, "A", ["a", "", '"B, C"', '"open'], 0.4
            ),
            period=_pick_default_or_edge_case(
                rng, period, ["2015-01-01", "2015-1-1,2015-03-01"]
            ),
            footer=rng.choice(
                ["All rows:" + ',"9,000,000,000"' * 13, "All rows:", "cut off", '"']
            ),
        )
    body = [
        "2015-01-01,C,P,CPM,Beta,5,1,0,0,0,0,0,0",
        "2015-01-02,C,P,CPM,Beta,6,,0,0,0,0,0,0",
    ]
    return files | {
        30: make_download(body, footer="All rows:,,,,,11,1"),
        31: make_download(body[::-1], footer='"All rows:",,,,,11,2'),
        32: make_download(body + body[:1]),
        33: make_download(body, titles=['"broken', *COLUMN_HEADERS]),
        34: make_download(body, titles=[""]),
        35: make_download(body)[:10],
        36: ["The report could not be produced."],
    }
