"""Test the snapshot jobs end to end against hand-computed results."""

import pytest

from adtally.ingest.market_list import read_market_table
from adtally.jobs.snapshot_report import (
    read_quarantine,
    run_monthly_report,
    run_snapshot_report,
)
from adtally.schema import (
    MEASURE_COLUMNS,
    SNAPSHOT_KEY,
    UnknownFieldError,
    report_fields,
)
from tests.support.builders import (
    FIELD_NAMES,
    COLUMN_HEADERS,
    make_download,
    read_part_files,
    write_files,
)
from tests.support.compare import collect_sorted_rows

METADATA = {
    "fields.csv": [",".join(FIELD_NAMES)],
    "markets_fields.csv": ["Code,Region,State,District,DMA,Hub,Tier,Digital"],
    "markets.csv": [
        '1,East,AA,North,"Alpha, AA",Hub,A,Yes',
        "2,East,BB,,Beta BB,Hub,A,Yes",
        "3,West,CC,South,Gamma,Hub,B,No",
    ],
}
FEBRUARY_LINES = [
    '2015-02-02,C2,P1,CPM,"Alpha, AA",7,0,0,0,0,0,0,0',
    '2015-02-02,C1,P2,CPC,Gamma,"1,000",20,3,4,2,2,1,1',
    "2015-02-01,C1,P1,CPM,Beta BB,10,1,1,0,0,0,0,1",
]
JANUARY_LINES = [
    '2015-01-03,C1,P1,CPM,"Alpha, AA",100,5,1,2,1,0,1,0',
    "2015-01-04,C1,P1,CPM,Gamma,50,2,0,1,0,1,0,1",
]
MONTHLY_ROWS = [
    "2015-01 C1 P1 CPM 150 50 7 2 1 0 3 1 2 0 2 2",
    "2015-02 C1 P1 CPM 10 0 1 0 1 0 0 0 0 0 1 0",
    "2015-02 C1 P2 CPC 1000 1000 20 20 3 3 4 4 3 3 3 3",
    "2015-02 C2 P1 CPM 7 0 0 0 0 0 0 0 0 0 0 0",
]
# Synthetic malformed lines: wrong field count, invalid date and invalid number.
MALFORMED_LINES = [
    "2015-01-05,C1,P1",
    "Jan,C1,P1,CPM,Gamma,1,1,1,1,1,1,1,1",
    "2015-01-05,C1,P1,CPM,Gamma,n/a,1,1,1,1,1,1,1",
]


@pytest.fixture
def metadata(tmp_path):
    return write_files(tmp_path / "metadata", METADATA, line_end="\r")


@pytest.fixture
def data(tmp_path):
    return write_files(
        tmp_path / "data",
        {"a.csv.gz": FEBRUARY_LINES, "b.csv": JANUARY_LINES + MALFORMED_LINES},
    )


def read_output_rows(output_path):
    """Return the data rows of the report's part files in order, replacing tabs with spaces."""
    parts = [part.splitlines() for part in read_part_files(output_path / "report")]
    assert {part[0] for part in parts} == {"\t".join(SNAPSHOT_KEY + MEASURE_COLUMNS)}
    return [line.replace("\t", " ") for part in parts for line in part[1:]]


def read_quarantined_rows(spark, output_path):
    rows = collect_sorted_rows(
        read_quarantine(spark, str(output_path)), "line_no", "fault", "line"
    )
    return [row[1:] for row in rows]


def test_lifetime_snapshot_is_written_in_display_order(
    spark, data, metadata, tmp_path, either_size
):
    snapshot_df = run_snapshot_report(spark, data, metadata, str(tmp_path))
    expected = [
        "2015-02 C1 P2 CPC 1000 1000 20 20 3 3 4 4 3 3 3 3",
        "2015-02 C1 P1 CPM 160 50 8 2 2 0 3 1 2 0 3 2",
        "2015-02 C2 P1 CPM 7 0 0 0 0 0 0 0 0 0 0 0",
        "2015-01 C1 P2 CPC 1000 1000 20 20 3 3 4 4 3 3 3 3",
        "2015-01 C1 P1 CPM 160 50 8 2 2 0 3 1 2 0 3 2",
    ]
    assert read_output_rows(tmp_path) == expected
    assert [
        " ".join(map(str, row)) for row in collect_sorted_rows(snapshot_df)
    ] == sorted(expected)
    assert read_quarantined_rows(spark, tmp_path) == list(
        zip(["width", "date", "number"], MALFORMED_LINES)
    )


def test_snapshot_aggregates_prepared_files_per_month(spark, data, metadata, tmp_path):
    run_snapshot_report(spark, data, metadata, str(tmp_path), per_month=True)
    assert read_output_rows(tmp_path) == MONTHLY_ROWS


def test_monthly_report_parses_each_download_with_its_own_header(
    spark, metadata, tmp_path
):
    legacy_headers = [
        "Row",
        *(header.replace("DCM", "DFA").upper() for header in COLUMN_HEADERS),
    ]
    downloads = {
        "february.csv.gz": make_download(
            [f"9,{line}" for line in FEBRUARY_LINES], legacy_headers
        ),
        "older/january.csv": make_download(JANUARY_LINES + MALFORMED_LINES),
        "failed.csv": ["The report could not be produced."],
    }
    folder = write_files(tmp_path / "downloads", downloads)
    run_monthly_report(spark, folder, read_market_table(spark, metadata), str(tmp_path))
    assert read_output_rows(tmp_path) == MONTHLY_ROWS
    assert read_quarantined_rows(spark, tmp_path) == list(
        zip(["width", "date", "number"], MALFORMED_LINES)
    )


def test_missing_input_folder_raises(spark, data, metadata, tmp_path):
    for folders in [(f"{tmp_path}/absent", metadata), (data, f"{tmp_path}/absent")]:
        with pytest.raises(FileNotFoundError, match="absent"):
            run_snapshot_report(spark, *folders, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_field_missing_from_header_raises(spark, data, metadata, tmp_path):
    fields = report_fields(order_activity="checkout")
    with pytest.raises(
        UnknownFieldError, match="checkout_am_click_through_conversions"
    ):
        run_snapshot_report(spark, data, metadata, f"{tmp_path}/out", fields)


def test_existing_report_is_not_overwritten(spark, data, metadata, tmp_path):
    write_files(tmp_path / "report", {"part-0": ["earlier"]})
    with pytest.raises(FileExistsError):
        run_snapshot_report(spark, data, metadata, str(tmp_path))
    assert read_part_files(tmp_path / "report") == ["earlier\n"]
