"""Tests for parsing report text into tokens, cells, field names, numbers and dates.

All inputs, including the malformed ones, are synthetic.
"""

import csv
from datetime import date
from itertools import product

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adtally.functions.cells import cell_integer, cell_text, is_broken, split_cells
from adtally.functions.evaluation import evaluate_once
from adtally.functions.names import field_name
from adtally.functions.tokens import keeps_its_places, split_tokens
from adtally.functions.values import month_of_text, strict_date, strict_integer
from adtally.plans import sql_parts
from tests.support.builders import FIELD_NAMES, COLUMN_HEADERS
from tests.support.compare import get_physical_plan

# All lines of up to seven characters built from one letter and the parser's special characters.
SHORT_LINES = [
    "".join(chars) for length in range(8) for chars in product('a,"^', repeat=length)
]


@pytest.fixture
def apply(spark):
    """Return a helper that applies a column function to strings and maps each input to its result."""

    def evaluate(column_fn, texts):
        df = spark.createDataFrame(pa.table({"text": list(texts)}))
        return dict(df.select("text", column_fn(F.col("text"))).collect())

    return evaluate


def cells_of(line):
    cells = split_cells(line)
    return F.when(~is_broken(cells), F.transform(cells, cell_text))


def parse_csv_strict(line):
    try:
        return [cell or None for cell in next(csv.reader([line], strict=True))] or [
            None
        ]
    except csv.Error:
        return None


def test_split_tokens_matches_known_examples(apply):
    expected = {
        "a,b,c": ["a", "b", "c"],
        "a,,c": ["a", "c"],
        'a,"x, y",c': ["a", "x y", "c"],
        '"a","b"': ["a", "b"],
        'x,",foo",y': ["x", "foo", "y"],
        '"a ""b"", c",d': ["a b", " c", "d"],
        "a^b,c": ["a^b", "c"],
        'a^b,"c"': ["a", "b", "c"],
        'foo 6" bar,x': ["foo 6 barx"],
        'foo 6",x,y': ["foo 6", "x", "y"],
        'a,b 6" d,"q",e': ["ab 6 d", "q", "e"],
        'a,"","1,234"': ["a", "1234"],
        " ,b": [" ", "b"],
        ",,": [],
        "": [],
    }
    assert apply(split_tokens, expected) == expected


def test_split_tokens_matches_reference_sql_on_all_short_lines(apply):
    lines = duckdb.from_arrow(pa.table({"line": SHORT_LINES}))
    expected = dict(lines.select(f"line, {sql_parts.TOKENS}").fetchall())
    assert apply(split_tokens, SHORT_LINES) == expected


def test_cell_parsing_matches_strict_csv_reader_on_all_short_lines(apply):
    assert apply(cells_of, SHORT_LINES) == {
        line: parse_csv_strict(line) for line in SHORT_LINES
    }


def test_line_without_column_shifts_has_one_token_per_cell(apply):
    aligned_lines = [
        line
        for line, is_aligned in apply(keeps_its_places, SHORT_LINES).items()
        if is_aligned
    ]
    assert 'a,"a,a"' in aligned_lines
    assert apply(split_tokens, aligned_lines) == {
        line: [cell.replace(",", "") for cell in parse_csv_strict(line)]
        for line in aligned_lines
    }


def test_parses_very_long_lines_without_truncation(apply):
    many_quotes = '"' + 'x""' * 200_000 + '",end'
    many_cells = ",".join(['"1,0"'] * 200_000)
    assert apply(cells_of, [many_quotes])[many_quotes] == ['x"' * 200_000, "end"]
    assert apply(split_tokens, [many_cells])[many_cells] == ["10"] * 200_000
    assert apply(keeps_its_places, [many_cells])[many_cells]


def test_normalizes_headers_to_field_names(apply):
    expected = {
        **dict(zip(COLUMN_HEADERS, FIELD_NAMES)),
        "Click Rate (%)": "click_rate_percent",
        "Cost - Net/Gross": "cost_net_gross",
        "Acme Inc., East": "acme_inc__east",
        "CATÉGORIE\t": "catégorie",
        " Date ": "_date_",
        "()": "",
    }
    assert apply(field_name, expected) == expected


def test_integer_parsing_accepts_only_ascii_int32_with_optional_sign(apply):
    invalid_inputs = [
        "",
        " 1",
        "1 ",
        "1\n",
        "1.0",
        "1e3",
        "+",
        " ",
        ".",
        "--1",
        "٣",
        "2147483648",
        "1,000",
    ]
    expected = {
        "+5": 5,
        "007": 7,
        "-2147483648": -(2**31),
        **dict.fromkeys(invalid_inputs),
    }
    assert apply(strict_integer, expected) == expected
    expected |= {'"1,000"': 1000, '"-,1"': -1, '","': None, '"1""0"': None, '1"0': None}
    assert apply(cell_integer, expected) == expected


def test_date_parsing_accepts_only_valid_complete_iso_dates(apply):
    invalid_inputs = [
        "2015-02-29",
        "2015-2-1",
        "2015-02",
        " 2015-02-01",
        "2015-02-01T00",
        "0000-01-01",
    ]
    expected = {"2016-02-29": date(2016, 2, 29), **dict.fromkeys(invalid_inputs)}
    assert apply(strict_date, expected) == expected


def test_month_extraction_checks_length_but_not_format(apply):
    expected = {"2015-01-31": "2015-01", "01/31/2015": "01/31/2", "2015-1": None}
    assert apply(month_of_text, expected) == expected


def test_evaluate_once_prevents_expression_duplication_in_filter(spark):
    cells_df = spark.range(1).select(
        evaluate_once(split_cells(F.col("id").cast("string"))).alias("cells")
    )
    plan = get_physical_plan(
        cells_df.where("size(cells) > 1 AND get(cells, 0) <> get(cells, 1)")
    )
    assert plan.count("regexp_extract_all") == 1
