"""Filters and reports for the digital footprint: the markets the advertiser can serve.

A footprint is a single-column DataFrame of market names with commas and quotes stripped. No join
hint is used: Spark broadcasts it below the auto-broadcast threshold and shuffles it otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.measures import total, total_cost
from adtally.functions.names import strip_commas_and_quotes
from adtally.ingest.market_list import DIGITAL_FLAG
from adtally.functions.values import format_month
from adtally.operators.filters import filter_in_list, filter_not_in_list, flag_in_list
from adtally.schema import BUY_KEY, ORDERS


def digital_footprint(markets: DataFrame) -> DataFrame:
    """Return the markets that have at least one service area flagged as digital."""
    digital_markets = markets.where(F.col("digital") == DIGITAL_FLAG)
    return digital_markets.select(strip_commas_and_quotes("dma").alias("market"))


def filter_in_footprint(df: DataFrame, footprint: DataFrame) -> DataFrame:
    """Return rows whose market is in the footprint."""
    return filter_in_list(df, strip_commas_and_quotes("market"), footprint)


def filter_out_of_footprint(df: DataFrame, footprint: DataFrame) -> DataFrame:
    """Return rows whose market is not in the footprint, including unknown and null markets."""
    return filter_not_in_list(df, strip_commas_and_quotes("market"), footprint)


def flag_footprint(
    df: DataFrame, footprint: DataFrame, flag_col: str = "in_footprint"
) -> DataFrame:
    """Add a boolean column indicating whether each row's market is in the footprint."""
    return flag_in_list(df, flag_col, strip_commas_and_quotes("market"), footprint)


def order_ratios(df: DataFrame, footprint: DataFrame) -> DataFrame:
    """Compute in/out-of-footprint order ratios per campaign, publisher, buying model and counter."""
    in_footprint = F.col("in_footprint")

    def compute_ratio(counter: str) -> Column:
        return F.try_divide(
            total(counter, where=in_footprint), total(counter, where=~in_footprint)
        )

    ratios = (compute_ratio(counter).alias(f"{counter}_ratio") for counter in ORDERS)
    return flag_footprint(df, footprint).groupBy(*BUY_KEY).agg(*ratios)


def compare_footprints(
    df: DataFrame, old_footprint: DataFrame, new_footprint: DataFrame
) -> DataFrame:
    """Compute the in-footprint impressions each campaign gains and loses under a new footprint."""
    in_old, in_new = F.col("in_old"), F.col("in_new")
    flagged_df = flag_footprint(
        flag_footprint(df, old_footprint, "in_old"), new_footprint, "in_new"
    )
    return flagged_df.groupBy("campaign").agg(
        total("impressions").alias("total_imps"),
        total("impressions", where=~in_old).alias("old_out_imps"),
        total("impressions", where=~in_new).alias("new_out_imps"),
        total("impressions", where=in_new & ~in_old).alias("gained_imps"),
        total("impressions", where=in_old & ~in_new).alias("lost_imps"),
    )


def placement_spend(df: DataFrame, footprint: DataFrame) -> DataFrame:
    """Compute total spend, out-of-footprint spend and last load time per month and placement."""
    out_of_footprint_spend = F.sum(F.when(~F.col("in_footprint"), F.col("media_cost")))
    month = format_month("report_date").alias("month")
    return (
        flag_footprint(df, footprint)
        .groupBy(month, "placement_id")
        .agg(
            F.count("*").alias("row_count"),
            total("impressions").alias("impressions"),
            total_cost().alias("spend"),
            F.coalesce(out_of_footprint_spend, F.lit(0)).alias("out_spend"),
            F.count_if(F.isnull("media_cost")).alias("uncosted_rows"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
