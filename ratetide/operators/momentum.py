"""Momentum: keys ranked by the mean length and the mean gain of their rising streaks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from ratetide.functions.numeric import MOMENTUM_PLACES
from ratetide.operators.ranking import with_ranks
from ratetide.operators.series import RATES, SeriesSpec
from ratetide.operators.streaks import find_streaks, streak_metrics
from ratetide.schemas import MEAN_CHANGE_COL, MEAN_LENGTH_COL
from ratetide.session import materialize

METRICS = (MEAN_LENGTH_COL, MEAN_CHANGE_COL)


def rank_momentum(
    rates: DataFrame, series: SeriesSpec = RATES, places: int = MOMENTUM_PLACES
) -> DataFrame:
    """Compute and rank both momentum metrics for every key with a streak. Ranks use rounded values."""
    metrics = streak_metrics(find_streaks(rates, series), series.key, places=places)
    return with_ranks(materialize(metrics), *METRICS)


def leaderboard(
    rates: DataFrame,
    series: SeriesSpec = RATES,
    top: int = 5,
    places: int = MOMENTUM_PLACES,
) -> DataFrame:
    """Return the ``top`` keys by streak length and the ``top`` keys by streak gain, including ties.

    A key that qualifies on both metrics appears twice.
    """
    rank_cols = [f"{metric}_rank" for metric in METRICS]
    return (
        rank_momentum(rates, series, places)
        .withColumn("board_rank", explode(array(*rank_cols)))
        .where(col("board_rank") <= top)
        .select(series.key, *METRICS, *rank_cols)
    )
