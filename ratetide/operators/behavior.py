"""Volatility and trend metrics: mean absolute daily return and share of positive returns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc

from ratetide.functions.clusters import STANDARD_RULES, ClusterRules
from ratetide.functions.numeric import BEHAVIOR_PLACES, round_half_up
from ratetide.operators.series import RATES, SeriesSpec, compute_returns
from ratetide.schemas import TREND_COL, VOLATILITY_COL
from ratetide.session import materialize


def behavior_metrics(
    returns: DataFrame,
    *by: str | Column,
    places: int = BEHAVIOR_PLACES,
    also: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute the return count, mean absolute return and share of positive returns per group.

    ``also`` maps column names to additional aggregates to compute in the same pass.
    """
    pct_change = col("pct_change")
    return returns.groupBy(*by).agg(
        count("*").alias("return_count"),
        round_half_up(avg(F.abs(pct_change)), places).alias(VOLATILITY_COL),
        round_half_up(count_if(pct_change > 0) / count("*"), places).alias(TREND_COL),
        *(aggregate.alias(name) for name, aggregate in (also or {}).items()),
    )


def with_clusters(
    metrics: DataFrame, rules: ClusterRules = STANDARD_RULES
) -> DataFrame:
    """Add ``volatility_cluster`` and ``trend_cluster`` based on the rounded metrics."""
    return metrics.select(
        "*",
        rules.volatility_cluster(col(VOLATILITY_COL)).alias("volatility_cluster"),
        rules.trend_cluster(col(TREND_COL)).alias("trend_cluster"),
    )


def cluster_by_behavior(
    rates: DataFrame, series: SeriesSpec = RATES, rules: ClusterRules = STANDARD_RULES
) -> DataFrame:
    """Compute metrics and clusters for every key with a return, sorted by descending trend."""
    metrics = behavior_metrics(compute_returns(rates, series), series.key).drop(
        "return_count"
    )
    # Materialize first: a sort samples its input, which would evaluate the full-history windows twice.
    return with_clusters(materialize(metrics), rules).orderBy(
        desc(TREND_COL), desc(VOLATILITY_COL)
    )
