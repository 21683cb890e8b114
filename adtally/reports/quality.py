"""Data quality reports: profiling, rule violations, unknown markets and publisher entity resolution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.measures import sum_columns, total
from adtally.functions.names import normalize_name, strip_commas_and_quotes
from adtally.operators.components import connected_components
from adtally.operators.filters import filter_not_in_list, resolve_column
from adtally.operators.fuzzy import edit_distance_join
from adtally.operators.joins import with_group_aggregates
from adtally.schema import BUY_KEY, COUNTERS
from adtally.storage.scratch import checkpoint

# Row-level validation rules, as SQL predicates that are true when the rule is violated.
ROW_RULES = {
    "missing_key": " OR ".join(f"{key} IS NULL" for key in ("report_date", *BUY_KEY)),
    "missing_counter": " OR ".join(f"{counter} IS NULL" for counter in COUNTERS),
    "negative_counter": " OR ".join(f"{counter} < 0" for counter in COUNTERS),
    "clicks_over_impressions": "impressions >= 0 AND clicks > impressions",
}


def profile_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per text column with null, blank and distinct counts, max length and mode."""
    column_value_pairs = [
        F.struct(
            F.lit(index).alias("column"), resolve_column(df, column).alias("value")
        )
        for index, column in enumerate(columns)
    ]
    value_counts = (
        df.select(F.inline(F.array(*column_value_pairs)))
        .groupBy("column", "value")
        .count()
    )
    # Add a zero-count row per column so that every column is reported even for empty input.
    column_indexes = df.sparkSession.range(len(columns), numPartitions=1)
    zero_counts = column_indexes.selectExpr(
        "int(id) AS column", "string(NULL) AS value", "0L AS count"
    )
    value = F.col("value")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-F.col("count")).alias("rank"), value))
    )
    normalized_stats = (
        value_counts.union(zero_counts)
        .groupBy("column", normalize_name(value).alias("folded"))
        .agg(
            total("count").alias("count"),
            F.count(value).alias("spellings"),
            F.max(F.length(value)).alias("length"),
            most_frequent.alias("top"),
        )
    )
    column_name = F.get(F.lit(list(columns)), "column").alias("column_name")
    return normalized_stats.groupBy(column_name).agg(
        total("count", where=F.isnull("folded")).alias("null_count"),
        total("count", where=F.col("folded") == "").alias("blank_count"),
        F.sum("spellings").alias("distinct_count"),
        F.count("folded").alias("folded_count"),
        F.max("length").alias("max_length"),
        F.min("top")["value"].alias("top_value"),
        (-F.min("top")["rank"]).alias("top_count"),
    )


def find_rule_violations(df: DataFrame) -> DataFrame:
    """Return one row per ``row_id`` and violated rule: ``ROW_RULES``, or ``repeated`` for duplicates."""
    # Encode violations as a bitmask so that only an ID and a small integer are shuffled.
    bitmask_sql = " + ".join(
        f"if({rule}, {1 << bit}, 0)" for bit, rule in enumerate(ROW_RULES.values())
    )
    flags_by_id = df.groupBy("row_id").agg(
        F.max(F.expr(bitmask_sql)).alias("flags"), F.count("*").alias("copies")
    )
    violated_rules = F.array(
        *(
            F.when(F.getbit("flags", F.lit(bit)) == 1, name)
            for bit, name in enumerate(ROW_RULES)
        ),
        F.when(F.col("copies") > 1, "repeated"),
    )
    invalid_df = flags_by_id.where("flags > 0 OR copies > 1")
    return invalid_df.select(
        "row_id", F.explode(violated_rules).alias("rule"), "copies"
    ).dropna(subset="rule")


def suggest_markets(
    df: DataFrame, markets: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return unknown markets, each with the closest known name within ``max_distance`` edits, if any."""
    known_markets = (
        markets.select(strip_commas_and_quotes("dma").alias("suggestion"))
        .dropna()
        .distinct()
    )
    market_totals = (
        df.dropna(subset="market")
        .groupBy(strip_commas_and_quotes("market").alias("market"))
        .agg(F.count("*").alias("row_count"), *sum_columns("impressions"))
    )
    unmatched_df = checkpoint(
        filter_not_in_list(market_totals, F.col("market"), known_markets).withColumn(
            "probe", normalize_name("market")
        )
    )
    candidates = known_markets.groupBy(
        normalize_name("suggestion").alias("target")
    ).agg(F.min("suggestion").alias("suggestion"))
    best_matches = (
        edit_distance_join(
            unmatched_df.select("probe"), candidates.select("target"), max_distance
        )
        .join(candidates, "target")
        .groupBy("probe")
        .agg(F.min(F.struct("distance", "suggestion")).alias("nearest"))
    )
    return unmatched_df.join(best_matches, "probe", "left").select(
        "market", "row_count", "impressions", "nearest.suggestion", "nearest.distance"
    )


def resolve_publishers(df: DataFrame) -> DataFrame:
    """Group site IDs linked transitively by publisher name and label each group with its latest name."""
    has_name = F.trim("publisher") != ""
    site_names = checkpoint(
        df.dropna(subset="site_id")
        .groupBy("site_id", "publisher", "report_date")
        .agg(F.max("row_id").alias("row_id"))
        .groupBy("site_id", F.when(has_name, normalize_name("publisher")).alias("name"))
        .agg(
            F.max(
                F.when(has_name, F.struct("report_date", "row_id", "publisher"))
            ).alias("latest")
        )
    )
    # Link sites that share a name to their minimum site ID, which needs only one edge per site.
    edges = with_group_aggregates(
        site_names.dropna(subset="name"), ["name"], F.min("site_id").alias("anchor")
    )
    labels = connected_components(edges.select("site_id", "anchor"))
    components = labels.withColumnRenamed("node", "site_id")
    sites = (
        site_names.groupBy("site_id")
        .agg(F.max("latest").alias("latest"))
        .join(components, "site_id", "left")
        .withColumn("component", F.coalesce("component", "site_id"))
    )
    return with_group_aggregates(
        sites,
        ["component"],
        F.min("site_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.max("latest")["publisher"].alias("current_name"),
    ).drop("component", "latest")
