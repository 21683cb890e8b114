"""Cluster placements by volume, response rates and out-of-footprint share."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.measures import total
from adtally.reports.footprint import flag_footprint
from adtally.schema import QUALIFICATIONS
from adtally.storage.scratch import checkpoint

FEATURES = ("log_imps", "click_rate", "qualification_rate", "out_share")

# The fit converges once no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.01
MAX_ITERATIONS = 1000


def build_placement_profiles(
    df: DataFrame, footprint: DataFrame, min_impressions: int = 1000
) -> DataFrame:
    """Compute ``FEATURES`` for each placement with enough impressions for reliable rates."""
    impressions = total("impressions")
    return (
        flag_footprint(
            df.where("impressions > 0 AND placement_id IS NOT NULL"), footprint
        )
        .groupBy("placement_id")
        .agg(
            impressions.alias("impressions"),
            F.log(impressions).alias("log_imps"),
            (total("clicks") / impressions).alias("click_rate"),
            (total(*QUALIFICATIONS) / impressions).alias("qualification_rate"),
            (total("impressions", where=~F.col("in_footprint")) / impressions).alias(
                "out_share"
            ),
        )
        .where(F.col("impressions") >= min_impressions)
        .drop("impressions")
    )


def segment_placements(
    profiles_df: DataFrame, num_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Assign each profile a zero-based ``segment`` using k-means on the standardised features."""
    profiles_df = checkpoint(profiles_df)
    row_count, means, stddevs = profiles_df.agg(
        F.count("*"),
        F.array(*map(F.avg, FEATURES)),
        F.array(*map(F.stddev_pop, FEATURES)),
    ).first()
    if row_count == 0:
        return profiles_df.withColumn("segment", F.lit(0))
    z_scores = [
        (F.col(feature) - mean) / stddev if stddev else F.lit(0.0)
        for feature, mean, stddev in zip(FEATURES, means, stddevs)
    ]
    features_df = profiles_df.withColumn(
        "features", array_to_vector(F.array(*z_scores))
    )
    k_means = KMeans(
        k=num_segments,
        seed=seed,
        tol=_TOLERANCE,
        maxIter=MAX_ITERATIONS,
        predictionCol="segment",
    )
    model = k_means.fit(features_df)
    if model.summary.numIter >= MAX_ITERATIONS:
        raise RuntimeError(
            f"the segments did not settle in {MAX_ITERATIONS} iterations"
        )
    return model.transform(features_df).drop("features")
