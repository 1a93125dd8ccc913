"""Currency rankings by streak length and gain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, create_map, desc, explode, lit, trunc

from ratetide.functions.numeric import MOMENTUM_PLACES, percent_change, round_half_up
from ratetide.operators.momentum import leaderboard, rank_momentum
from ratetide.operators.ranking import filter_top_ranked, with_ranks
from ratetide.operators.series import SeriesSpec
from ratetide.operators.streaks import find_streaks, streak_metrics
from ratetide.schemas import MEAN_CHANGE_COL, MEAN_LENGTH_COL, SYMBOL_COL
from ratetide.session import materialize
from ratetide.sources.inputs import read_rates


def momentum_leaderboard(
    spark: SparkSession, data_dir: str, top: int = 5, strict: bool = False
) -> DataFrame:
    """Return the top currencies by mean rising streak length, together with the top by mean gain.

    If ``strict``, a streak that starts at 0 fails the job instead of being excluded.
    """
    return leaderboard(read_rates(spark, data_dir), SeriesSpec(strict=strict), top)


def momentum_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both momentum metrics and their ranks for every currency that has a streak."""
    return rank_momentum(read_rates(spark, data_dir))


def momentum_with_base_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank currencies by mean streak gain, including the first increase that momentum excludes.

    The gain is measured from the rate before that increase, so only positive base rates count.
    """
    full_change = percent_change(col("end_rate"), col("base_rate"))
    metrics = (
        find_streaks(read_rates(spark, data_dir))
        .where(col("base_rate") > 0)
        .groupBy(SYMBOL_COL)
        .agg(
            count("*").alias("streak_count"),
            round_half_up(avg(full_change), MOMENTUM_PLACES).alias("avg_full_change"),
        )
    )
    return with_ranks(materialize(metrics), "avg_full_change")


def falling_momentum(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Return two leaderboards for falling streaks: one by mean length and one by mean decline.

    ``board`` is ``length`` or ``change``, and ``board_rank`` is the rank on it. Ties share a rank.
    """
    metrics = streak_metrics(
        find_streaks(read_rates(spark, data_dir), falling=True), SYMBOL_COL
    )
    mean_length = col(MEAN_LENGTH_COL)
    mean_change = col(MEAN_CHANGE_COL)
    scores = create_map(lit("length"), mean_length, lit("change"), -mean_change)
    entries = metrics.select("*", explode(scores).alias("board", "score"))
    return filter_top_ranked(
        entries, desc("score"), top, "board_rank", by=["board"]
    ).select(
        "board",
        SYMBOL_COL,
        "board_rank",
        mean_length.alias("avg_cons_neg_days"),
        mean_change.alias("avg_cons_neg_change"),
    )


def monthly_momentum_leaders(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Return each month's top currencies by mean gain, attributing each streak to its end month."""
    streaks = find_streaks(read_rates(spark, data_dir))
    monthly_streaks = streaks.withColumn("month_start", trunc("end_date", "month"))
    metrics = streak_metrics(monthly_streaks, "month_start", SYMBOL_COL).drop(
        MEAN_LENGTH_COL
    )
    return filter_top_ranked(
        metrics, desc(MEAN_CHANGE_COL), top, "month_rank", ["month_start"]
    )
