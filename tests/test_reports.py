"""Test report results on worked examples and the physical plan properties needed at scale."""

import re

import pytest

from adtally.plans import prepared, quality, selections, snapshots
from adtally.plans import sql_parts as sql
from adtally.reports.quality import resolve_publishers, suggest_markets
from adtally.schema import UnknownFieldError
from tests.support.brute_force import edit_distance
from tests.support.builders import ad_rows
from tests.support.compare import get_physical_plan, collect_sorted_rows, run_sql


def test_suggests_closest_match_for_unlisted_market(spark):
    listed_markets = [("Alpha, AA",), ("Beta",), ("Bata",), ("Évry",), (None,)]
    markets_df = spark.createDataFrame(listed_markets, "dma string")
    reported_markets = [
        '"Alpha, AA"',
        " ALPHA, AA",
        " ALPHA AA",
        "Alfa AA",
        "Bota",
        "ÉVRY",
        "",
        None,
    ]
    df = ad_rows(
        spark, *({"market": market, "impressions": 2} for market in reported_markets)
    )
    assert collect_sorted_rows(suggest_markets(df, markets_df)) == [
        ("", 1, 2, None, None),
        (" ALPHA AA", 2, 4, "Alpha AA", 0),
        ("Alfa AA", 1, 2, "Alpha AA", 2),
        ("Bota", 1, 2, "Bata", 1),
        ("ÉVRY", 1, 2, "Évry", 0),
    ]


def test_market_suggestions_match_brute_force(spark, tables):
    def get_distinct_names(column, table):
        rows = run_sql(
            tables, f"SELECT DISTINCT {sql.bare(column)} AS name FROM {table}"
        )
        return {row["name"] for row in rows} - {None}

    listed_markets = get_distinct_names("dma", "markets")
    expected = []
    for market in sorted(get_distinct_names("market", "ad_rows") - listed_markets):
        normalized = market.strip(" ").lower()
        nearest = min(
            (edit_distance(normalized, name.strip(" ").lower()), name)
            for name in listed_markets
        )
        expected.append((market, *nearest) if nearest[0] <= 2 else (market, None, None))
    matches_df = quality.unlisted_market_matches(spark, tables)
    assert (
        collect_sorted_rows(matches_df, "market", "distance", "suggestion") == expected
    )


def test_sites_are_linked_transitively_by_non_blank_names(spark):
    site_name_pairs = [
        (4, "Old"),
        (3, " OLD "),
        (3, "New"),
        (2, "new"),
        (2, " "),
        (1, " "),
        (None, "Old"),
    ]
    df = ad_rows(
        spark,
        *({"site_id": site_id, "publisher": name} for site_id, name in site_name_pairs),
    )
    expected = [(1, 1, 1, None), (2, 2, 3, "new"), (3, 2, 3, "new"), (4, 2, 3, "new")]
    assert collect_sorted_rows(resolve_publishers(df)) == expected


@pytest.mark.parametrize(
    "report, parameter",
    [
        (prepared.project_report_fields, ["campaign", "absent"]),
        (prepared.distinct_field_values, ["absent"]),
        (prepared.geo_values, ["absent"]),
        (prepared.filter_by_field, "absent"),
        (prepared.split_lines_by_field, "absent"),
        (selections.split_by_campaign, "absent"),
    ],
)
def test_rejects_unknown_field(spark, warehouse, report, parameter):
    with pytest.raises(UnknownFieldError, match="absent"):
        report(spark, warehouse, parameter)


def test_snapshot_uses_single_pruned_scan_and_partial_aggregation(spark, warehouse):
    plan = get_physical_plan(snapshots.snapshot_by_month(spark, warehouse))
    (read_schema,) = re.findall(r"ReadSchema: struct<(report_date.*)>", plan)
    assert "placement" not in read_schema and "media_cost" not in read_schema
    assert "BroadcastHashJoin" in plan and "partial_sum" in plan
    assert "Sort" not in plan and "Python" not in plan


def test_drilldown_filters_are_pushed_down(spark, warehouse):
    plan = get_physical_plan(
        snapshots.campaign_drilldown(spark, warehouse, "C", "2015-01", "CPM")
    )
    pushed_filters = " ".join(re.findall(r"PushedFilters: .*", plan))
    assert (
        "EqualTo(campaign,C)" in pushed_filters
        and "EqualTo(buy_model,CPM)" in pushed_filters
    )
    assert "LessThanOrEqual(report_date,2015-01-31)" in pushed_filters
