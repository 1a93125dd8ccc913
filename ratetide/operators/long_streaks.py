"""Streak metrics for series that are too long for one task.

A *rising run* (numbered by the ``climb`` column) is a non-rising row plus the consecutive rises
after it, so a run of two or more rows is a streak with its base row. Runs in the interior of a
chunk are complete and are aggregated locally. Only a chunk's first and last run can cross a chunk
boundary, so each chunk sends at most three rows to the task that merges them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from ratetide.functions.numeric import percent_change
from ratetide.operators.chunks import (
    HOT_KEY_ROW_THRESHOLD,
    chunk_hot_keys,
    chunk_window,
)

# Position of a run within its chunk.
_FIRST, _INNER, _LAST = 1, 2, 3

_MERGE_AGGREGATES = {
    "size": F.sum,
    "low": F.min,
    "first_rise": F.min,
    "high": F.max,
    "streak_count": F.sum,
    "longest_streak": F.max,
    "total_length": F.sum,
    "total_change": F.sum,
}


def _merge_rising_runs(runs: DataFrame, *by: str) -> DataFrame:
    return runs.groupBy(*by).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in _MERGE_AGGREGATES.items())
    )


def _streak_contributions(is_complete: Column) -> dict[str, Column]:
    """Return a run's partial metrics, null unless it is a complete streak with a defined change."""
    metrics = {
        "streak_count": lit(1),
        "longest_streak": col("size"),
        "total_length": col("size"),
        "total_change": percent_change(col("high"), col("first_rise")),
    }
    is_valid_streak = is_complete & (col("first_rise") != 0)
    return {name: when(is_valid_streak, metric) for name, metric in metrics.items()}


def _find_rising_runs(
    chunked: DataFrame, key_col: str, order_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per rising run in each chunk, with its position in the chunk as ``place``."""
    window = chunk_window([key_col], order_cols)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_rise = coalesce(col(value_col) > lag(value_col).over(window), lit(False))
    position = (
        when(col("climb") == 1, _FIRST)
        .when(bool_or("is_last"), _LAST)
        .otherwise(_INNER)
    )
    return (
        chunked.withColumns(
            {"rose": is_rise, "is_last": lead(value_col).over(window).isNull()}
        )
        .withColumn("climb", count_if(~col("rose")).over(running_window))
        .groupBy(key_col, "chunk", "climb")
        .agg(
            count("*").alias("size"),
            F.min(value_col).alias("low"),
            F.min(when(col("rose"), col(value_col))).alias("first_rise"),
            F.max(value_col).alias("high"),
            position.alias("place"),
        )
    )


def _merge_across_chunks(partial_runs: DataFrame, key_col: str) -> DataFrame:
    """Merge each chunk's first run into the previous chunk's last run if the rise continues."""
    window = Window.partitionBy(key_col).orderBy("chunk", "place")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_continuation = (col("place") == _FIRST) & (col("low") > lag("high").over(window))
    labeled = partial_runs.withColumn(
        "goes_on", coalesce(is_continuation, lit(False))
    ).withColumns(
        {
            "climb": count_if(~col("goes_on")).over(running_window),
            "at_edge": col("place") != _INNER,
            "first_rise": when(col("goes_on"), col("low")).otherwise(col("first_rise")),
        }
    )
    return _merge_rising_runs(labeled, key_col, "climb", "at_edge")


def long_series_streaks(
    df: DataFrame,
    key_col: str,
    order_cols: Sequence[str],
    value_col: str,
    busy_rows: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Compute the row count, streak count, longest streak and mean streak length and change per key.

    Streaks that start at 0 have no defined change and are excluded. The means are unrounded.
    """
    runs = _find_rising_runs(
        chunk_hot_keys(df, [key_col], order_cols, busy_rows),
        key_col,
        order_cols,
        value_col,
    )
    with_inner_metrics = runs.withColumns(_streak_contributions(col("place") == _INNER))
    merged = _merge_across_chunks(
        _merge_rising_runs(with_inner_metrics, key_col, "chunk", "place"), key_col
    )
    boundary_metrics = _streak_contributions(col("at_edge"))
    complete_runs = merged.withColumns(
        {name: coalesce(name, expr) for name, expr in boundary_metrics.items()}
    )
    return _merge_rising_runs(complete_runs, key_col).select(
        key_col,
        col("size").alias("rows"),
        zeroifnull("streak_count").alias("streak_count"),
        "longest_streak",
        try_divide("total_length", "streak_count").alias("mean_length"),
        try_divide("total_change", "streak_count").alias("mean_change"),
    )
