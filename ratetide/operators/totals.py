"""Momentum and behavior metrics computed from additive per-row contributions.

A rising row adds its increase, as a percentage of the streak's first rate, to the streak's gain.
The metrics as of any date therefore derive from cumulative sums, and a key's saved totals and last
row are enough state to process new dates incrementally.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    expr,
    lag,
    last,
    lead,
    lit,
    max_by,
    row_number,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from ratetide.functions.clusters import STANDARD_RULES, ClusterRules
from ratetide.functions.numeric import (
    BEHAVIOR_PLACES,
    MOMENTUM_PLACES,
    percent_change,
    percent_of,
    round_half_up,
)
from ratetide.operators.behavior import with_clusters
from ratetide.operators.series import RATES, SeriesSpec
from ratetide.schemas import (
    CLUSTER_COLUMNS,
    MEAN_CHANGE_COL,
    MEAN_LENGTH_COL,
    RATE_TYPE,
    SYMBOL_COL,
    TREND_COL,
    VOLATILITY_COL,
)
from ratetide.session import broadcast_if_small, materialize

SUM_COLUMNS = {
    "observations": "bigint",
    "streak_count": "bigint",
    "streak_rises": "bigint",
    "streak_gain": "double",
    "return_count": "bigint",
    "up_count": "bigint",
    "abs_return_sum": "double",
}
# State of the streak in progress at a row: its rise count and its starting rate.
OPEN_STREAK_COLUMNS = {"open_rises": "bigint", "open_start_rate": RATE_TYPE}
STATE_COLUMNS = {**OPEN_STREAK_COLUMNS, **SUM_COLUMNS}
STATE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in STATE_COLUMNS.items())

# Metric name -> (numerator, denominator, decimal places to report).
METRICS = {
    MEAN_LENGTH_COL: ("streak_rises + streak_count", "streak_count", MOMENTUM_PLACES),
    MEAN_CHANGE_COL: ("streak_gain", "streak_count", MOMENTUM_PLACES),
    VOLATILITY_COL: ("abs_return_sum", "return_count", BEHAVIOR_PLACES),
    TREND_COL: ("up_count", "return_count", BEHAVIOR_PLACES),
}

# ``prior_change`` is the mean streak gain excluding the key's last row.
METRICS_SCHEMA = ", ".join(
    [
        f"{SYMBOL_COL} string, last_date date, last_rate {RATE_TYPE}",
        *(f"{name} double" for name in (*METRICS, "prior_change")),
        *(f"{name} string" for name in CLUSTER_COLUMNS),
        STATE_SCHEMA,
    ]
)

MONTH = "month_start"
MONTH_TOTALS_SCHEMA = f"{SYMBOL_COL} string, {MONTH} date, last_date date, last_rate {RATE_TYPE}, {STATE_SCHEMA}"


def compute_metric(name: str) -> Column:
    """Compute an unrounded metric from the sum columns; null if the denominator is 0."""
    numerator, denominator, _ = METRICS[name]
    return expr(f"try_divide({numerator}, {denominator})")


def with_metrics(totals: DataFrame, rules: ClusterRules = STANDARD_RULES) -> DataFrame:
    """Add the four rounded metrics and the two cluster labels."""
    rounded_metrics = {
        name: round_half_up(compute_metric(name), places)
        for name, (_, _, places) in METRICS.items()
    }
    return with_clusters(totals.withColumns(rounded_metrics), rules)


def _prepend_saved_totals(
    rates: DataFrame, saved_totals: DataFrame | None, series: SeriesSpec
) -> DataFrame:
    """Prepend each key's last saved row to its newer rates, with totals in ``saved_*`` columns."""
    rows = rates.select(series.key, series.date, series.value)
    if saved_totals is None:
        null_state = {
            f"saved_{name}": lit(None).cast(dtype)
            for name, dtype in STATE_COLUMNS.items()
        }
        return rows.withColumns({"is_saved": lit(False), **null_state})
    saved_rows = saved_totals.select(
        series.key,
        col("last_date").alias(series.date),
        col("last_rate").alias(series.value),
        lit(True).alias("is_saved"),
        *(col(name).alias(f"saved_{name}") for name in STATE_COLUMNS),
    )
    last_saved_date = F.max(when(col("is_saved"), col(series.date)))
    return (
        rows.withColumn("is_saved", lit(False))
        .unionByName(saved_rows, allowMissingColumns=True)
        .withColumn("saved_until", last_saved_date.over(Window.partitionBy(series.key)))
        .where(
            col("is_saved")
            | col("saved_until").isNull()
            | (col(series.date) > col("saved_until"))
        )
    )


def _with_streak_flags(df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Add each row's ``position`` and return, and whether it ``rose`` and ``opens`` a streak."""
    date_window = series.in_order
    rate = col(series.value)
    prev_rate = col("prev_rate")
    is_rise = coalesce(rate > prev_rate, lit(False))
    prev_is_rise = coalesce(
        prev_rate > col("second_prev_rate"), col("prev_open_rises") > 0, lit(False)
    )
    return df.select(
        "*",
        row_number().over(date_window).alias("position"),
        lag(rate).over(date_window).alias("prev_rate"),
        lag(rate, 2).over(date_window).alias("second_prev_rate"),
        lag("saved_open_rises").over(date_window).alias("prev_open_rises"),
        lead(series.date).over(date_window).isNull().alias("is_last"),
    ).select(
        "*",
        is_rise.alias("rose"),
        (is_rise & ~prev_is_rise).alias("opens"),
        percent_change(rate, prev_rate).alias("pct_change"),
    )


def _with_open_streak(flagged_rates: DataFrame, series: SeriesSpec) -> DataFrame:
    """Add the current count of consecutive rises and the starting rate of the latest streak."""
    cumulative_window = series.so_far
    position = col("position")
    base_position = when(~col("rose"), position - zeroifnull("saved_open_rises"))
    start_rate = coalesce(
        when(col("opens"), col(series.value)), "saved_open_start_rate"
    )
    return flagged_rates.select(
        "*",
        (
            position - last(base_position, ignorenulls=True).over(cumulative_window)
        ).alias("open_rises"),
        last(start_rate, ignorenulls=True)
        .over(cumulative_window)
        .alias("open_start_rate"),
    )


def _row_contributions(series: SeriesSpec) -> dict[str, Column]:
    """Return expressions for a row's contribution to each sum; null and false count as 0."""
    is_rise = col("rose")
    is_streak_start = col("opens")
    start_rate = col("open_start_rate")
    prev_rate = col("prev_rate")
    pct_change = col("pct_change")
    pct_gain = percent_of(
        when(~is_streak_start, col(series.value) - prev_rate), start_rate, series.strict
    )
    return {
        "observations": lit(1),
        "streak_count": is_streak_start & (start_rate != 0),
        "streak_rises": is_rise & (start_rate != 0),
        "streak_gain": when(is_rise, pct_gain),
        "return_count": prev_rate != 0,
        "up_count": pct_change > 0,
        "abs_return_sum": F.abs(pct_change),
    }


def compute_contributions(
    rates: DataFrame, saved_totals: DataFrame | None = None, series: SeriesSpec = RATES
) -> DataFrame:
    """Compute each row's contribution to the sums, along with its open streak state.

    Each key in ``saved_totals`` starts with a row flagged ``is_saved`` that contributes those
    totals. Rates dated on or before that row are treated as already counted and skipped.
    """
    rows = _with_open_streak(
        _with_streak_flags(_prepend_saved_totals(rates, saved_totals, series), series),
        series,
    )
    contributions = (
        coalesce(f"saved_{name}", contribution.cast(SUM_COLUMNS[name]), lit(0)).alias(
            name
        )
        for name, contribution in _row_contributions(series).items()
    )
    series_columns = (series.key, series.date, series.value)
    return rows.select(
        *series_columns, "is_saved", "is_last", *OPEN_STREAK_COLUMNS, *contributions
    )


def mean_change_where(condition: Column) -> Column:
    """Aggregate the contributions matching ``condition`` into a rounded mean streak gain."""
    gain, count = (
        F.sum(when(condition, col(name))) for name in ("streak_gain", "streak_count")
    )
    return round_half_up(try_divide(gain, count), MOMENTUM_PLACES)


def compute_totals(
    rates: DataFrame, saved_totals: DataFrame | None = None, series: SeriesSpec = RATES
) -> DataFrame:
    """Compute totals per key, omitting keys with no rows newer than their ``saved_totals``."""
    is_last = col("is_last")
    return (
        compute_contributions(rates, saved_totals, series)
        .where(~(is_last & col("is_saved")))
        .groupBy(series.key)
        .agg(
            *_summary_aggregates(series),
            mean_change_where(~is_last).alias("prior_change"),
        )
    )


def _summary_aggregates(series: SeriesSpec) -> list[Column]:
    """Return aggregate expressions for a group's latest values and summed contributions."""
    return [
        F.max(series.date).alias("last_date"),
        max_by(series.value, series.date).alias("last_rate"),
        *(max_by(name, series.date).alias(name) for name in OPEN_STREAK_COLUMNS),
        *(F.sum(name).alias(name) for name in SUM_COLUMNS),
    ]


def month_end_totals(
    rates: DataFrame, saved_totals: DataFrame | None = None, series: SeriesSpec = RATES
) -> DataFrame:
    """Accumulate totals per month with data. The ``is_last`` row matches ``compute_totals``."""
    cumulative_window = Window.partitionBy(series.key).orderBy(MONTH)
    is_last = col("is_last")
    prior_columns = {
        f"prior_{name}": when(~is_last, col(name))
        for name in METRICS[MEAN_CHANGE_COL][:2]
    }
    return (
        compute_contributions(rates, saved_totals, series)
        .where(~(is_last & col("is_saved")))
        .groupBy(series.key, trunc(series.date, "month").alias(MONTH))
        .agg(
            *_summary_aggregates(series),
            bool_or(is_last).alias("is_last"),
            *(
                F.sum(contribution).alias(name)
                for name, contribution in prior_columns.items()
            ),
        )
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window)
                for name in (*SUM_COLUMNS, *prior_columns)
            }
        )
        .withColumn(
            "prior_change", round_half_up(try_divide(*prior_columns), MOMENTUM_PLACES)
        )
        .drop(*prior_columns)
    )


def get_latest_totals(
    monthly_totals: DataFrame, series: SeriesSpec = RATES
) -> DataFrame:
    """Return the latest month-end totals for each key."""
    columns = ("last_date", "last_rate", *STATE_COLUMNS)
    return monthly_totals.groupBy(series.key).agg(
        *(max_by(name, MONTH).alias(name) for name in columns)
    )


def running_totals(
    rates: DataFrame, saved_totals: DataFrame | None = None, series: SeriesSpec = RATES
) -> DataFrame:
    """Compute cumulative totals for each row not already covered by ``saved_totals``."""
    return (
        compute_contributions(rates, saved_totals, series)
        .withColumns({name: F.sum(name).over(series.so_far) for name in SUM_COLUMNS})
        .where(~col("is_saved"))
        .drop("is_saved")
    )


def refresh_totals(
    saved_totals: DataFrame,
    new_rates: DataFrame,
    monthly_totals: DataFrame,
    history_since: Callable[[date], DataFrame],
    series: SeriesSpec = RATES,
) -> DataFrame:
    """Recompute ``month_end_totals`` for keys with ``new_rates`` not yet in ``saved_totals``.

    Keys with only newer dates resume from their saved totals without reading history. A
    late-arriving row can split or extend a streak, so its key is replayed from its last
    ``monthly_totals`` snapshot before that month. History is read only from the earliest such month.
    """
    key = series.key
    columns = [series.key, series.date, series.value]
    first_new_dates = new_rates.groupBy(key).agg(
        F.min(series.date).alias("first_added")
    )
    affected_totals = materialize(saved_totals.join(first_new_dates, key))
    is_late = col("first_added") <= col("last_date")
    rows = new_rates.select(*columns)
    initial_state = affected_totals.where(~is_late)
    late_keys = affected_totals.where(is_late).select(
        key, trunc("first_added", "month").alias("replay_from")
    )
    if earliest_month := late_keys.agg(F.min("replay_from")).first()[0]:
        late_keys = broadcast_if_small(late_keys)
        replay_from = col("replay_from")
        replay_rows = (
            history_since(earliest_month)
            .join(late_keys, key)
            .where(col(series.date) >= replay_from)
        )
        rows = rows.join(late_keys, key, "left_anti").unionByName(
            replay_rows.select(*columns)
        )
        snapshots = get_latest_totals(
            monthly_totals.join(late_keys, key).where(col(MONTH) < replay_from), series
        )
        initial_state = initial_state.select(snapshots.columns).unionByName(snapshots)
    return month_end_totals(rows, initial_state, series)
