"""Performance reports: out-of-footprint spend, funnels, unit costs, regions, concentration, overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.measures import count_where, sum_columns, total, total_cost
from adtally.functions.names import strip_commas_and_quotes
from adtally.operators.joins import with_group_aggregates
from adtally.operators.ordering import top_n_per_group, with_rank, with_running_total
from adtally.reports.footprint import flag_footprint, filter_out_of_footprint
from adtally.reports.snapshot import sum_by_month, with_subtotals
from adtally.schema import MEASURES, ORDERS, QUALIFICATIONS


def top_out_of_footprint_publishers(
    df: DataFrame, footprint: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each month's ``top_n`` publishers by out-of-footprint impressions, with their cost."""
    out_of_footprint = ~F.col("in_footprint")
    publisher_totals = sum_by_month(
        flag_footprint(df.dropna(subset=["report_date", "publisher"]), footprint),
        ["publisher"],
        total("impressions").alias("total_imps"),
        total("impressions", where=out_of_footprint).alias("out_imps"),
        total_cost(where=out_of_footprint).alias("out_cost"),
    ).where("out_imps > 0")
    ranked_df = top_n_per_group(
        publisher_totals,
        "leak_rank",
        top_n,
        [F.desc("out_imps"), "publisher"],
        ["month"],
    )
    out_share = F.try_divide("out_imps", "total_imps").alias("out_share")
    return ranked_df.select(
        "month",
        "leak_rank",
        "publisher",
        "total_imps",
        "out_imps",
        "out_cost",
        out_share,
    )


def build_funnel(df: DataFrame, footprint: DataFrame) -> DataFrame:
    """Build each campaign's impression-to-order conversion funnel, split by footprint flag."""
    impressions = total("impressions")
    clicks = total("clicks")
    qualifications = total(*QUALIFICATIONS)
    orders = total(*ORDERS)
    grouped = flag_footprint(df, footprint).groupBy("campaign", "in_footprint")
    return grouped.agg(
        impressions.alias("impressions"),
        clicks.alias("clicks"),
        qualifications.alias("qualifications"),
        orders.alias("order_count"),
        F.try_divide(clicks, impressions).alias("click_rate"),
        F.try_divide(qualifications, impressions).alias("qualification_rate"),
        F.try_divide(orders, qualifications).alias("close_rate"),
        F.try_divide(total(*MEASURES["vttvord"]), orders).alias("view_share"),
    )


def effective_prices(df: DataFrame, footprint: DataFrame) -> DataFrame:
    """Compute effective CPM, in-footprint CPM, CPC and cost per order by month and buying model."""
    in_footprint_imps = total("impressions", where=F.col("in_footprint"))

    def compute_unit_cost(units: Column, multiplier: int = 1) -> Column:
        return F.try_divide(total_cost().cast("double") * multiplier, units)

    return sum_by_month(
        flag_footprint(df, footprint),
        ["buy_model"],
        total_cost().alias("spend"),
        compute_unit_cost(total("impressions"), 1000).alias("cost_per_thousand"),
        compute_unit_cost(in_footprint_imps, 1000).alias("cost_per_thousand_inside"),
        compute_unit_cost(total("clicks")).alias("cost_per_click"),
        compute_unit_cost(total(*ORDERS)).alias("cost_per_order"),
    )


def rank_expansion_candidates(df: DataFrame, footprint: DataFrame) -> DataFrame:
    """Rank out-of-footprint markets by number of qualifications. Ties share a rank."""
    market_demand = (
        filter_out_of_footprint(df.dropna(subset="market"), footprint)
        .groupBy(strip_commas_and_quotes("market").alias("market"))
        .agg(
            total("impressions").alias("impressions"),
            total(*QUALIFICATIONS).alias("qualifications"),
            total(*ORDERS).alias("order_count"),
            F.count_distinct("campaign").alias("campaigns"),
        )
    )
    return with_rank(market_demand, "demand_rank", [F.desc("qualifications")], "int")


def regional_totals(df: DataFrame, markets: DataFrame) -> DataFrame:
    """Roll up delivery to state, region and grand totals.

    A market that spans several service areas is counted once, under the most common region and
    state among those areas. Markets missing from ``markets`` are grouped under null.
    """
    region_cols = ["region_name", "state_code"]
    region_lookup = (
        markets.dropna(subset=["dma", *region_cols])
        .groupBy(strip_commas_and_quotes("dma").alias("market"), *region_cols)
        .count()
        .groupBy("market")
        .agg(
            F.min_by(
                F.struct(*region_cols), F.struct(-F.col("count"), *region_cols)
            ).alias("home")
        )
        .select("market", "home.*")
    )
    market_totals = df.groupBy("market").agg(
        F.count("*").alias("row_count"),
        *sum_columns("impressions", "clicks"),
        total(*ORDERS).alias("order_count"),
    )
    enriched_df = market_totals.withColumn(
        "market", strip_commas_and_quotes("market")
    ).join(region_lookup, "market", "left")
    return with_subtotals(enriched_df.drop("market"), region_cols)


def spend_concentration(df: DataFrame, percent: int = 80) -> DataFrame:
    """Return each campaign's top placements until their cumulative spend share reaches ``percent``."""
    placement_totals = (
        df.dropna(subset=["campaign", "placement_id"])
        .groupBy("campaign", "placement_id")
        .agg(total_cost().alias("spend"))
        .where("spend > 0")
    )
    ranked_df = with_running_total(
        placement_totals, "spend", [F.desc("spend"), "placement_id"], ["campaign"]
    )
    running_spend, campaign_spend = (
        F.col(name).cast("decimal(30,2)") for name in ("running_total", "group_total")
    )
    return ranked_df.where(
        (running_spend - F.col("spend")) * 100 < campaign_spend * percent
    ).select(
        "campaign",
        "placement_id",
        F.col("row_no").cast("int").alias("spend_rank"),
        "spend",
        (running_spend.cast("double") / campaign_spend.cast("double")).alias(
            "running_share"
        ),
    )


def campaign_overlap(df: DataFrame) -> DataFrame:
    """Measure each campaign's overlap with others in the same slot (day, publisher and market).

    Campaigns are counted per slot rather than joined pairwise, so cost stays linear in slot size.
    """
    slot_key = ["report_date", "publisher", "market"]
    campaign_slots = (
        df.where("impressions > 0")
        .dropna(subset=["campaign", *slot_key])
        .groupBy(*slot_key, "campaign")
        .agg(F.sum("impressions").alias("impressions"))
    )
    # Count a column instead of `*` so both uses of `campaign_slots` match and reuse one shuffle.
    overlap_df = with_group_aggregates(
        campaign_slots, slot_key, (F.count("impressions") - 1).alias("rivals")
    )
    has_overlap = F.col("rivals") > 0
    return overlap_df.groupBy("campaign").agg(
        F.count("*").alias("slots"),
        count_where(has_overlap).alias("contested_slots"),
        total("impressions").alias("impressions"),
        total("impressions", where=has_overlap).alias("contested_imps"),
        F.max("rivals").alias("max_rivals"),
    )
