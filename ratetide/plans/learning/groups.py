"""K-means clustering of currencies and similarity search for co-moving pairs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    datediff,
    lit,
    log1p,
    map_from_entries,
    size,
    stddev_pop,
    struct,
    transform,
    when,
    zeroifnull,
)

from ratetide import defaults
from ratetide.functions.clusters import STANDARD_RULES, ClusterRules
from ratetide.operators.behavior import behavior_metrics
from ratetide.operators.kmeans import fit_centers, nearest_center
from ratetide.operators.series import compute_returns, compute_returns_between
from ratetide.operators.similarity import find_similar_pairs
from ratetide.schemas import DATE_COL, SYMBOL_COL, TREND_COL, VOLATILITY_COL
from ratetide.session import materialize
from ratetide.sources.inputs import read_rates


def kmeans_behavior_clusters(
    spark: SparkSession,
    data_dir: str,
    iterations: int = 10,
    rules: ClusterRules = STANDARD_RULES,
) -> DataFrame:
    """Cluster currencies with k-means, initialized from the six rule-based clusters.

    The features are log volatility and trend strength, each scaled to unit standard deviation.
    """
    metrics = materialize(
        behavior_metrics(compute_returns(read_rates(spark, data_dir)), SYMBOL_COL)
        .drop("return_count")
        .withColumn(
            "start_cluster", rules.cluster_number(col(VOLATILITY_COL), col(TREND_COL))
        )
    )
    features = {"x": log1p(VOLATILITY_COL), "y": col(TREND_COL)}
    # Detect constant features by range, since floating-point error can make their stddev nonzero.
    stddevs = metrics.agg(
        *(
            when(F.max(feature) > F.min(feature), stddev_pop(feature))
            for feature in features.values()
        )
    ).first()
    points = metrics.withColumns(
        {
            name: features[name] / stddev if stddev else lit(0.0)
            for name, stddev in zip(features, stddevs)
        }
    )
    centers = fit_centers(points, list(features), "start_cluster", iterations)
    return points.withColumn(
        "final_cluster", nearest_center(list(features), centers)
    ).drop(*features)


def co_moving_currencies(
    spark: SparkSession,
    data_dir: str,
    first_day: date = defaults.QUARTER_START,
    last_day: date = defaults.REPORT_DATE,
    threshold: float = 0.95,
    min_moves: int = 30,
) -> DataFrame:
    """Find pairs with nearly identical returns over a period, such as pegs or duplicate series.

    Uses the cosine similarity of daily returns, with missing days filled with 0. Only currencies
    with at least ``min_moves`` nonzero returns are compared.
    """
    num_days = (last_day - first_day).days + 1
    return_entry = struct(datediff(DATE_COL, lit(first_day)), "pct_change")
    dense_vector = transform(
        lit(list(range(num_days))), lambda day: zeroifnull(col("moves")[day])
    )
    return_vectors = (
        compute_returns_between(read_rates(spark, data_dir), first_day, last_day)
        .where(col("pct_change") != 0)
        .groupBy(SYMBOL_COL)
        .agg(map_from_entries(collect_list(return_entry)).alias("moves"))
        .where(size("moves") >= min_moves)
        .select(col(SYMBOL_COL).alias("id"), dense_vector.alias("vector"))
    )
    return find_similar_pairs(return_vectors, num_days, threshold).toDF(
        "symbol_a", "symbol_b", "similarity"
    )
