"""Currencies grouped by daily volatility and by their share of rising days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    col,
    count,
    count_if,
    lag,
    lead,
    trunc,
    when,
)

from ratetide import defaults
from ratetide.functions.clusters import (
    STANDARD_RULES,
    TRENDING_UP,
    VOLATILE,
    ClusterRules,
)
from ratetide.functions.numeric import percent_change
from ratetide.operators.behavior import (
    behavior_metrics,
    cluster_by_behavior,
    with_clusters,
)
from ratetide.operators.series import (
    RATES,
    SeriesSpec,
    compute_returns,
    with_previous,
    with_returns,
)
from ratetide.operators.totals import compute_metric, compute_totals, with_metrics
from ratetide.schemas import (
    CLUSTER_COLUMNS,
    DATE_COL,
    MEAN_CHANGE_COL,
    MEAN_LENGTH_COL,
    RATE_COL,
    SYMBOL_COL,
)
from ratetide.sources.inputs import read_rates


def behavior_clusters(
    spark: SparkSession,
    data_dir: str,
    rules: ClusterRules = STANDARD_RULES,
    strict: bool = False,
) -> DataFrame:
    """Return each currency's volatility, trend strength and cluster, strongest trend first.

    If ``strict``, a return following a rate of 0 fails the job instead of being skipped.
    """
    return cluster_by_behavior(
        read_rates(spark, data_dir), SeriesSpec(strict=strict), rules
    )


def monthly_behavior_clusters(
    spark: SparkSession, data_dir: str, rules: ClusterRules = STANDARD_RULES
) -> DataFrame:
    """Cluster currencies per calendar month. Each return counts toward the month it ends in."""
    month = trunc(DATE_COL, "month").alias("month_start")
    metrics = behavior_metrics(
        compute_returns(read_rates(spark, data_dir)), SYMBOL_COL, month
    )
    return with_clusters(metrics, rules)


def cluster_transitions(
    spark: SparkSession, data_dir: str, rules: ClusterRules = STANDARD_RULES
) -> DataFrame:
    """Count cluster transitions between consecutive months.

    This measures label stability. The transition shares of each source cluster, including
    self-transitions, sum to 1. A month without returns has no cluster and so no transitions.
    """
    month_window = Window.partitionBy(SYMBOL_COL).orderBy("month_start")
    prev_month = lag("month_start").over(month_window)
    from_columns = ["from_volatility", "from_trend"]
    to_columns = ["to_volatility", "to_trend"]
    transitions = monthly_behavior_clusters(spark, data_dir, rules).select(
        lag("volatility_cluster").over(month_window).alias("from_volatility"),
        lag("trend_cluster").over(month_window).alias("from_trend"),
        col("volatility_cluster").alias("to_volatility"),
        col("trend_cluster").alias("to_trend"),
        (add_months(prev_month, 1) == col("month_start")).alias("is_adjacent"),
    )
    outgoing_total = F.sum("transitions").over(Window.partitionBy(*from_columns))
    return (
        transitions.where("is_adjacent")
        .groupBy(*from_columns, *to_columns)
        .agg(count("*").alias("transitions"))
        .withColumn("transition_share", col("transitions") / outgoing_total)
    )


def cluster_momentum_profile(
    spark: SparkSession, data_dir: str, rules: ClusterRules = STANDARD_RULES
) -> DataFrame:
    """Return the currency count and rising-streak statistics for each cluster.

    The means are taken over all streaks of a cluster, not over its currencies, and are unrounded.
    """
    sum_columns = ("streak_count", "streak_rises", "streak_gain")
    symbol_totals = compute_totals(read_rates(spark, data_dir)).where(
        col("return_count") > 0
    )
    return (
        with_metrics(symbol_totals, rules)
        .groupBy(*CLUSTER_COLUMNS)
        .agg(
            count("*").alias("symbols"),
            *(F.sum(name).alias(name) for name in sum_columns),
        )
        .select(
            *CLUSTER_COLUMNS,
            "symbols",
            col("streak_count").alias("streaks"),
            compute_metric(MEAN_LENGTH_COL).alias("avg_streak_length"),
            compute_metric(MEAN_CHANGE_COL).alias("avg_streak_change"),
        )
    )


def counter_trend_rebounds(
    spark: SparkSession, data_dir: str, rules: ClusterRules = STANDARD_RULES
) -> DataFrame:
    """Summarize dips and rebounds for volatile, upward-trending currencies.

    A dip is a negative return directly followed by another return; it rebounds if that next return
    is positive. A high rebound rate supports a buy-the-dip strategy.
    """
    pct_change = col("pct_change")
    next_change = col("next_change")
    is_dip = (pct_change < 0) & next_change.isNotNull()
    returns = (
        with_returns(read_rates(spark, data_dir))
        .withColumn("next_change", lead(pct_change).over(RATES.in_order))
        .where(pct_change.isNotNull())
    )
    dip_aggregates = {
        "dips": count_if(is_dip),
        "rebounds": count_if(is_dip & (next_change > 0)),
        "avg_dip": avg(when(is_dip, pct_change)),
        "avg_next_return": avg(when(is_dip, next_change)),
    }
    return (
        with_clusters(behavior_metrics(returns, SYMBOL_COL, also=dip_aggregates), rules)
        .where(
            (col("volatility_cluster") == VOLATILE)
            & (col("trend_cluster") == TRENDING_UP)
        )
        .where(col("dips") > 0)
        .select(SYMBOL_COL, *dip_aggregates)
    )


def rebased_behavior_clusters(
    spark: SparkSession,
    data_dir: str,
    base: str = defaults.ALTERNATIVE_BASE,
    rules: ClusterRules = STANDARD_RULES,
) -> DataFrame:
    """Cluster currencies against another base currency, using the dates on which it has a rate.

    Each rate is divided by the new base's rate for the same date. This cancels out movements of the
    stored base, so a currency pegged to the new base has zero volatility.
    """
    rates = read_rates(spark, data_dir)
    base_rates = rates.where((col(SYMBOL_COL) == base) & (col(RATE_COL) != 0)).select(
        DATE_COL, col(RATE_COL).alias("base_rate")
    )
    # One symbol has at most one row per calendar day, so its rates are small enough to broadcast.
    rates_with_base = rates.where(col(SYMBOL_COL) != base).join(
        broadcast(base_rates), DATE_COL
    )
    # Cross-multiply to avoid division rounding error, so a pegged currency's return is exactly 0.
    scaled_rate = col(RATE_COL) * col("prev_base")
    scaled_prev_rate = col("prev_rate") * col("base_rate")
    cross_returns = (
        with_previous(rates_with_base)
        .withColumn("prev_base", lag("base_rate").over(RATES.in_order))
        .where(col("prev_rate") != 0)
        .withColumn("pct_change", percent_change(scaled_rate, scaled_prev_rate))
    )
    return with_clusters(behavior_metrics(cross_returns, SYMBOL_COL), rules)
