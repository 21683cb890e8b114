"""Builders for small, hand-written test inputs. All names and figures are synthetic."""

import gzip
from datetime import date, datetime
from decimal import Decimal

from adtally.schema import COUNTERS, REPORT_FIELDS
from adtally.sources.tables import SCHEMAS

FIELD_NAMES = [names[0] for names in REPORT_FIELDS.values()]
COLUMN_HEADERS = [
    "Date",
    "Campaign",
    "Site (DCM)",
    "Placement Cost Structure",
    "Designated Market Area (DMA)",
    "Impressions",
    "Clicks",
    *(
        f"{activity}: {interaction}-through Conversions"
        for activity in (
            "Consumer Remarketing : Fiber TV LoopQ Success",
            "Consumer Order Confirmation : Fiber TV Order AM",
            "Consumer Order Confirmation : Fiber TV Order NC",
        )
        for interaction in ("Click", "View")
    ),
]

_DEFAULT_ROW = {
    "loaded_at": "2015-01-02",
    "report_date": "2015-01-01",
    "campaign": "C",
    "site_id": 1,
    "publisher": "P",
    "placement_id": 1,
    "placement": "Banner",
    "buy_model": "CPM",
    "market": "Alpha",
    **dict.fromkeys(COUNTERS, 0),
    "media_cost": "1",
}
_PARSERS = {
    "loaded_at": datetime.fromisoformat,
    "report_date": date.fromisoformat,
    "media_cost": Decimal,
}


def ad_rows(spark, *overrides):
    """Build an ad row from the defaults for each override. By default ``row_id`` counts from 1."""
    rows = [
        {**_DEFAULT_ROW, "row_id": n, **override}
        for n, override in enumerate(overrides, start=1)
    ]
    for row in rows:
        for column, parse in _PARSERS.items():
            row[column] = None if row[column] is None else parse(str(row[column]))
    return spark.createDataFrame(rows, SCHEMAS["ad_rows"])


def make_footprint(spark, *markets):
    """Build a footprint DataFrame containing the given markets."""
    return spark.createDataFrame([(market,) for market in markets], "market string")


def make_report_line(
    report_date="2015-01-01", campaign="C", market="Alpha", impressions=1
):
    """Build a CSV data line matching ``COLUMN_HEADERS``."""
    return f"{report_date},{campaign},P,CPM,{market},{impressions},0,0,0,0,0,0,0"


def make_download(
    body,
    titles=COLUMN_HEADERS,
    account="A",
    period="2015-01-01,2015-01-31",
    footer="All rows:",
):
    """Build the lines of a downloaded report: preamble, header, body and footer."""
    preamble = ["Delivery", "", "Produced,today", f"Account,{account}", "Clock,UTC"]
    return [
        *preamble,
        f"Period,{period}",
        "Note,",
        "",
        "Columns",
        ",".join(titles),
        *body,
        footer,
    ]


def make_line_rows(files):
    """Build ``(file_id, line_no, line)`` tuples from a mapping of file ID to lines."""
    return [
        (file_id, line_no, line)
        for file_id, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def make_line_table(spark, files):
    """Build a ``report_lines`` DataFrame from a mapping of file ID to lines."""
    return spark.createDataFrame(make_line_rows(files), SCHEMAS["report_lines"])


def write_files(folder, files, line_end="\n"):
    """Write each file's lines under ``folder``, gzipping ``.gz`` files. Return the folder path."""
    for name, lines in files.items():
        content = "".join(line + line_end for line in lines).encode()
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    return str(folder)


def read_part_files(folder):
    """Return the contents of each part file in ``folder``, ordered by file name."""
    return [
        (
            gzip.decompress(part.read_bytes())
            if part.suffix == ".gz"
            else part.read_bytes()
        ).decode()
        for part in sorted(folder.glob("part-*"))
    ]
