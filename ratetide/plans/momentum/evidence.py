"""Robustness checks for the ranking by mean streak gain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count_if,
    desc,
    lag,
    max_by,
    trunc,
    when,
)

from ratetide.functions.numeric import MOMENTUM_PLACES, percent_change, round_half_up
from ratetide.operators.ranking import filter_top_ranked, with_ranks
from ratetide.operators.report import REPORT_SIZE
from ratetide.operators.streaks import find_streaks
from ratetide.operators.totals import compute_contributions, compute_metric
from ratetide.schemas import DATE_COL, MEAN_CHANGE_COL, RATE_COL, SYMBOL_COL
from ratetide.session import materialize
from ratetide.sources.inputs import read_rates


def smoothed_momentum_ranks(
    spark: SparkSession, data_dir: str, assumed_streaks: int = 10
) -> DataFrame:
    """Rank currencies by both raw and smoothed mean streak gain.

    One outlier streak can put a new currency at the top of the report. ``tempered_change`` shrinks
    the mean of a short history toward zero by adding ``assumed_streaks`` zero-gain streaks.
    """
    total_gain = F.sum("perc_change")
    count = F.count("*")
    metrics = (
        find_streaks(read_rates(spark, data_dir))
        .dropna(subset=["perc_change"])
        .groupBy(SYMBOL_COL)
        .agg(
            count.alias("streak_count"),
            round_half_up(total_gain / count, MOMENTUM_PLACES).alias(MEAN_CHANGE_COL),
            round_half_up(
                total_gain / (count + assumed_streaks), MOMENTUM_PLACES
            ).alias("tempered_change"),
        )
    )
    return with_ranks(materialize(metrics), MEAN_CHANGE_COL, "tempered_change")


def _compute_monthly_outcomes(rates: DataFrame) -> DataFrame:
    """Compute each currency's monthly return and its mean streak gain over all prior months."""
    month_window = Window.partitionBy(SYMBOL_COL).orderBy("month_start")
    history_window = month_window.rowsBetween(Window.unboundedPreceding, -1)
    sum_cols = ("streak_gain", "streak_count")
    closing_rate = col("closing_rate")
    is_consecutive = add_months(lag("month_start").over(month_window), 1) == col(
        "month_start"
    )
    return (
        compute_contributions(rates)
        .groupBy(SYMBOL_COL, trunc(DATE_COL, "month").alias("month_start"))
        .agg(
            max_by(RATE_COL, DATE_COL).alias("closing_rate"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        .withColumns({name: F.sum(name).over(history_window) for name in sum_cols})
        .withColumn(
            "opening_rate", when(is_consecutive, lag(closing_rate).over(month_window))
        )
        .select(
            "month_start",
            round_half_up(compute_metric(MEAN_CHANGE_COL), MOMENTUM_PLACES).alias(
                "known_gain"
            ),
            percent_change(closing_rate, col("opening_rate")).alias("outcome"),
        )
        .dropna()
    )


def momentum_backtest(
    spark: SparkSession, data_dir: str, top: int = REPORT_SIZE
) -> DataFrame:
    """Compare the monthly returns of the top currencies by streak gain with the market's.

    Leaders are selected using data as of the end of the previous month. A currency is eligible if
    it had a streak by then and has rates in both months. Returns are measured between the two
    months' closing rates.
    """
    outcomes = materialize(_compute_monthly_outcomes(read_rates(spark, data_dir)))

    def summarize_returns(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy("month_start").agg(
            F.count("*").alias(f"{prefix}_count"),
            count_if(col("outcome") > 0).alias(f"{prefix}_risen"),
            avg("outcome").alias(f"{prefix}_return"),
        )

    leaders = filter_top_ranked(
        outcomes, desc("known_gain"), top, "place", by=["month_start"]
    )
    return summarize_returns(leaders, "leader").join(
        summarize_returns(outcomes, "market"), "month_start"
    )
