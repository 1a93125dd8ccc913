"""Detect calm, turbulent and trending regimes in each currency's history.

Returns are normalized by each currency's typical absolute return, so low- and high-volatility
currencies share one hidden Markov model. The model learns each regime's distribution and duration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    exp,
    inline,
    lag,
    least,
    lit,
    log,
    row_number,
    signum,
    sort_array,
    struct,
    zeroifnull,
)

from ratetide.functions.numeric import BEHAVIOR_PLACES, round_half_up
from ratetide.operators.hidden_states import Model, State, fit, with_states
from ratetide.operators.series import RATES, compute_returns
from ratetide.schemas import DATE_COL, SYMBOL_COL, TREND_COL, VOLATILITY_COL
from ratetide.session import materialize
from ratetide.sources.inputs import read_rates

# Regime, direction and initial parameters of each state. Constant rates need their own calm state;
# otherwise any rate that changes would look turbulent by comparison.
_STATES = (
    ("calm", None, State(lean=0.0, spread=0.3)),
    ("calm", None, State(lean=0.0, spread=1.6)),
    ("turbulent", None, State(lean=0.0, spread=3.5)),
    ("trending", "up", State(lean=0.6, spread=1.6)),
    ("trending", "down", State(lean=-0.6, spread=1.6)),
)
_INITIAL_SWITCH_PROBABILITY = 0.05
# Normalized returns beyond this magnitude are treated as data errors and clamped to it.
_MAX_MOVES = 10.0


def aggregate_return_segments(rates: DataFrame, segment_length: int) -> DataFrame:
    """Aggregate returns into segments of ``segment_length``, collected into one array per symbol.

    Array size is bounded by the number of calendar days, so each history can be decoded in full.
    """
    full_window = RATES.in_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    pct_change = col("pct_change")
    normalized_return = col("moves")
    # The geometric mean skips zero returns and is robust to outliers.
    typical_abs_return = exp(avg(log(F.abs(pct_change))).over(full_window))
    segment_number = ceil(row_number().over(RATES.in_order) / segment_length)
    segments = (
        compute_returns(rates)
        .withColumns(
            {
                "moves": zeroifnull(pct_change / typical_abs_return),
                "position": segment_number,
            }
        )
        .withColumn(
            "moves",
            signum(normalized_return)
            * least(F.abs(normalized_return), lit(_MAX_MOVES)),
        )
        .groupBy(SYMBOL_COL, "position")
        .agg(
            count("*").alias("size"),
            F.sum(normalized_return).alias("total"),
            F.sum(normalized_return * normalized_return).alias("squares"),
            F.min(DATE_COL).alias("start_date"),
            F.max(DATE_COL).alias("end_date"),
            count_if(pct_change > 0).alias("ups"),
            F.sum(F.abs(pct_change)).alias("moved"),
        )
    )
    segment = struct(*segments.drop(SYMBOL_COL).columns)
    return segments.groupBy(SYMBOL_COL).agg(
        sort_array(collect_list(segment)).alias("spells")
    )


def _merge_regime_periods(segments: DataFrame) -> DataFrame:
    """Merge each symbol's consecutive segments that share a regime and direction."""
    segment_window = Window.partitionBy(SYMBOL_COL).orderBy("position")
    cumulative_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    label = struct("regime", "direction")
    return_count = F.sum("size")
    return (
        segments.withColumn("switched", label != lag(label).over(segment_window))
        .withColumn("period", count_if("switched").over(cumulative_window) + 1)
        .groupBy(SYMBOL_COL, "period", "regime", "direction")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            return_count.alias("return_count"),
            round_half_up(F.sum("moved") / return_count, BEHAVIOR_PLACES).alias(
                VOLATILITY_COL
            ),
            round_half_up(F.sum("ups") / return_count, BEHAVIOR_PLACES).alias(
                TREND_COL
            ),
        )
    )


def learn_behavior_regimes(
    spark: SparkSession, data_dir: str, segment_length: int = 5, iterations: int = 4
) -> DataFrame:
    """Split each currency's history into numbered periods, each with a single learned regime.

    Every return belongs to exactly one period, and the regime can change every ``segment_length``
    returns. Only trending periods have a ``direction``.
    """
    regimes, directions, states = zip(*_STATES)
    sequences = materialize(
        aggregate_return_segments(read_rates(spark, data_dir), segment_length)
    )
    model = fit(sequences, Model(states, _INITIAL_SWITCH_PROBABILITY), iterations)
    labels = {"regime": regimes, "direction": directions}
    label_columns = {
        name: lit(list(values))[col("state")] for name, values in labels.items()
    }
    state_segment_pairs = arrays_zip(
        col("states").alias("state"), col("spells").alias("spell")
    )
    segments = with_states(sequences, model).select(
        SYMBOL_COL, inline(state_segment_pairs)
    )
    return _merge_regime_periods(
        segments.select(SYMBOL_COL, "state", "spell.*").withColumns(label_columns)
    )
