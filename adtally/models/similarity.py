"""Find benchmark campaigns with a similar distribution of impressions across markets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.names import strip_commas_and_quotes
from adtally.operators.neighbours import BLOCK_ROWS, LOSSLESS_REACH, cosine_neighbours


def find_similar_campaigns(
    df: DataFrame,
    k: int = 5,
    reach: float = LOSSLESS_REACH,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each campaign's ``k`` nearest neighbours by cosine similarity of market impressions.

    The search is exact by default; a ``reach`` below 1 trades recall for speed.
    """
    market_impressions_df = (
        df.where("impressions > 0")
        .dropna(subset=["campaign", "market"])
        .groupBy("campaign", strip_commas_and_quotes("market").alias("market"))
        .agg(F.sum("impressions"))
    )
    neighbours_df = cosine_neighbours(market_impressions_df, k, reach, block_rows)
    return neighbours_df.withColumnsRenamed(
        {"item": "campaign", "rank": "neighbour_rank"}
    )
