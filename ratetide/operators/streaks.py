"""Streaks: maximal runs of rows that are each strictly above (or below) the preceding row.

A streak's length includes the base row before its first rise, but its change is measured over the
rising rows only. A single rise therefore has length 2 and a change of 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lead,
    lit,
)

from ratetide.functions.numeric import MOMENTUM_PLACES, percent_change, round_half_up
from ratetide.operators.series import RATES, SeriesSpec, with_previous
from ratetide.schemas import MEAN_CHANGE_COL, MEAN_LENGTH_COL


def label_streaks(
    rates: DataFrame, series: SeriesSpec = RATES, falling: bool = False
) -> DataFrame:
    """Add ``prev_rate``, ``in_streak`` and ``streak_group`` to every row.

    Each row outside a streak starts a new group, so a streak shares the group of its base row.
    """
    value = col(series.value)
    prev_value = col("prev_rate")
    in_streak = value < prev_value if falling else value > prev_value
    return (
        with_previous(rates, series)
        .withColumn("in_streak", coalesce(in_streak, lit(False)))
        .withColumn("streak_group", count_if(~col("in_streak")).over(series.so_far))
    )


def find_streaks(
    rates: DataFrame, series: SeriesSpec = RATES, falling: bool = False
) -> DataFrame:
    """Return one row per streak, with its dates, rates, ``streak_length`` and ``perc_change``.

    ``base_rate`` is the rate before the first move; ``is_open`` marks a streak that includes the
    key's last row. ``perc_change`` is null where the streak starts at 0.
    """
    start_agg, end_agg = (F.max, F.min) if falling else (F.min, F.max)
    is_last_row = lead(series.date).over(series.in_order).isNull()
    return (
        label_streaks(rates.withColumn("is_last_row", is_last_row), series, falling)
        .where("in_streak")
        .groupBy(series.key, "streak_group")
        .agg(
            F.min(series.date).alias("start_date"),
            F.max(series.date).alias("end_date"),
            (count("*") + 1).alias("streak_length"),
            start_agg("prev_rate").alias("base_rate"),
            start_agg(series.value).alias("start_rate"),
            end_agg(series.value).alias("end_rate"),
            bool_or("is_last_row").alias("is_open"),
        )
        .withColumn(
            "perc_change",
            percent_change(col("end_rate"), col("start_rate"), series.strict),
        )
    )


def streak_metrics(
    streaks: DataFrame, *by: str, places: int = MOMENTUM_PLACES
) -> DataFrame:
    """Compute streak count, mean length and mean change per group, excluding null ``perc_change``."""
    return (
        streaks.where(col("perc_change").isNotNull())
        .groupBy(*by)
        .agg(
            count("*").alias("streak_count"),
            round_half_up(avg("streak_length"), places).alias(MEAN_LENGTH_COL),
            round_half_up(avg("perc_change"), places).alias(MEAN_CHANGE_COL),
        )
    )
