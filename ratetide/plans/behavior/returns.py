"""Daily returns, per currency and across the market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    percentile_approx,
    unix_date,
    when,
    year,
)

from ratetide.functions.numeric import BEHAVIOR_PLACES, round_half_up
from ratetide.operators.clipping import clipped_means
from ratetide.operators.ranking import filter_top_ranked
from ratetide.operators.series import RATES, compute_returns, with_returns
from ratetide.schemas import DATE_COL, RATE_COL, SYMBOL_COL
from ratetide.sources.inputs import read_rates

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rate's percent change from the previous rate and the gap in days.

    A currency's first rate has no return, nor does a rate that follows a 0.
    """
    gap_days = datediff(DATE_COL, "prev_date").cast("bigint").alias("gap_days")
    return compute_returns(read_rates(spark, data_dir)).select(
        SYMBOL_COL, DATE_COL, "pct_change", gap_days
    )


def rolling_behavior(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Compute rolling volatility and trend strength for every date with a return.

    The window spans ``days`` calendar days, including the current one, even if some have no rate.
    """
    date_window = Window.partitionBy(SYMBOL_COL).orderBy(unix_date(DATE_COL))
    rolling_window = date_window.rangeBetween(1 - days, Window.currentRow)
    pct_change = col("pct_change")
    return_count = col("return_count")
    return (
        compute_returns(read_rates(spark, data_dir))
        .select(
            SYMBOL_COL,
            DATE_COL,
            count("*").over(rolling_window).alias("return_count"),
            F.sum(F.abs(pct_change)).over(rolling_window).alias("moved"),
            count_if(pct_change > 0).over(rolling_window).alias("ups"),
        )
        .select(
            SYMBOL_COL,
            DATE_COL,
            return_count,
            (col("moved") / return_count).alias(f"volatility_{days}d"),
            (col("ups") / return_count).alias(f"trend_strength_{days}d"),
        )
    )


def daily_top_movers(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Return each day's top gainers and losers, including ties.

    Returns are ranked after rounding to five decimal places; those that round to 0 are excluded.
    """
    pct_change = col("pct_change")
    movers = (
        compute_returns(read_rates(spark, data_dir))
        .withColumn("pct_change", round_half_up(pct_change, BEHAVIOR_PLACES))
        .where(pct_change != 0)
        .select(
            DATE_COL,
            SYMBOL_COL,
            when(pct_change > 0, "gainer").otherwise("loser").alias("side"),
            pct_change,
        )
    )
    return filter_top_ranked(
        movers, F.abs(pct_change).desc(), top, "mover_rank", by=[DATE_COL, "side"]
    )


def market_breadth(
    spark: SparkSession, data_dir: str, long_streak_rises: int = 3
) -> DataFrame:
    """Count the currencies that are rising, falling, flat or in a long streak on each day.

    ``first_seen`` counts currencies on their first day, and ``in_long_streak`` those that have
    risen at least ``long_streak_rises`` times in a row. If most currencies move in the same
    direction, the base currency probably moved.
    """
    rate = col(RATE_COL)
    prev_rate = col("prev_rate")
    streak_window = RATES.in_order.rowsBetween(1 - long_streak_rises, Window.currentRow)
    return (
        with_returns(read_rates(spark, data_dir))
        .withColumn("recent_rises", count_if(rate > prev_rate).over(streak_window))
        .groupBy(DATE_COL)
        .agg(
            count_if(rate > prev_rate).alias("rising"),
            count_if(rate < prev_rate).alias("falling"),
            count_if(rate == prev_rate).alias("flat"),
            count_if(prev_rate.isNull()).alias("first_seen"),
            count_if(col("recent_rises") == long_streak_rises).alias("in_long_streak"),
            avg(F.abs("pct_change")).alias("avg_abs_return"),
        )
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of all daily returns per year using mergeable sketches.

    They show whether the fixed threshold between stable and volatile still suits the market.
    """
    estimates = percentile_approx(
        "pct_change", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        compute_returns(read_rates(spark, data_dir))
        .groupBy(year(DATE_COL).alias("rate_year"))
        .agg(count("*").alias("return_count"), estimates.alias("estimates"))
        .select(
            "rate_year",
            "return_count",
            *(col("estimates")[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def clipped_volatility(
    spark: SparkSession, data_dir: str, factor: float = 5.0
) -> DataFrame:
    """Compute volatility, iteratively dropping absolute returns above ``factor`` times the mean.

    One bad rate can greatly inflate the raw volatility, which is included for comparison.
    ``rounds`` is the number of iterations that dropped an outlier.
    """
    abs_returns = compute_returns(read_rates(spark, data_dir)).select(
        SYMBOL_COL, F.abs("pct_change").alias("size")
    )
    return clipped_means(abs_returns, SYMBOL_COL, factor).select(
        SYMBOL_COL,
        col("count").alias("return_count"),
        col("raw_mean").alias("raw_volatility"),
        col("passes").alias("rounds"),
        col("dropped").alias("dropped_returns"),
        col("clipped_mean").alias("clipped_volatility"),
    )
