"""Score incoming quotes for source errors before the first-wins load makes them permanent.

Each quote is compared with the median of its symbol's three preceding daily rates, stored or
quoted, so a single outlier is ignored and a real level shift is accepted after two days. The
deviation is scaled by the symbol's volatility, estimated from its full history.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    exp,
    lag,
    lead,
    least,
    lit,
    log,
    rint,
    sort_array,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from ratetide.functions.numeric import signed_log
from ratetide.operators.quotes import filter_complete_quotes, get_first_quotes
from ratetide.operators.series import RATES
from ratetide.schemas import DATE_COL, RATE_COL, RATE_KEY, RATE_SCALE, SYMBOL_COL
from ratetide.sources.inputs import read_quotes, read_rates

_TICK = 10.0**-RATE_SCALE
# One pseudo-observation of this size is added so that a new symbol has a volatility estimate.
_PRIOR_MOVE = 0.01
# Cap the tolerance so a misplaced decimal point scores above 9 even for a volatile or new currency.
_MAX_TOLERANCE = 0.25
# The standard deviation of Gaussian noise divided by the geometric mean of its absolute value.
_GEOMETRIC_MEAN_TO_STDDEV = 1.887


def _log_ratio(rate: Column, reference_rate: Column) -> Column:
    """Return the absolute log ratio of two rates, extended to zero and negative values."""
    return F.abs(signed_log(rate / _TICK) - signed_log(reference_rate / _TICK))


def _build_daily_series(rates: DataFrame, quotes: DataFrame) -> DataFrame:
    """Build the deduplicated series a load would produce, with each quoted day's ``first_quote``."""
    dedup_window = Window.partitionBy(SYMBOL_COL).orderBy(DATE_COL, "source_id")
    day = col(DATE_COL)
    quote_id = col("source_id")
    next_quote_id = when(
        lead(day).over(dedup_window) == day, lead(quote_id).over(dedup_window)
    )
    return (
        rates.unionByName(get_first_quotes(quotes), allowMissingColumns=True)
        .select(
            *RATE_KEY,
            RATE_COL,
            quote_id.isNull().alias("is_stored"),
            coalesce(quote_id, next_quote_id).alias("first_quote"),
            day.eqNullSafe(lag(day).over(dedup_window)).alias("is_ignored"),
        )
        .where(~col("is_ignored"))
    )


def _estimate_volatility(abs_log_return: Column) -> Column:
    """Estimate the stddev of a symbol's daily log returns using an outlier-robust geometric mean.

    About one standard error is added to widen the tolerance for symbols with little history.
    """
    full_window = RATES.in_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    log_stddev = log(abs_log_return * _GEOMETRIC_MEAN_TO_STDDEV)
    total = zeroifnull(F.sum(log_stddev).over(full_window)) + math.log(_PRIOR_MOVE)
    count = F.count(log_stddev).over(full_window) + 1
    return exp(total / count + 1 / sqrt(count))


def _compute_expected_rates(rates: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the expected rate, ``tolerance`` and quote to load for each quoted symbol and date.

    All three are computed with a single shuffle and sort of the history.
    """
    lag_columns = {
        f"{name}_{offset}": lag(column, offset).over(RATES.in_order)
        for name, column in (("rate", RATE_COL), ("day", DATE_COL))
        for offset in (1, 2, 3)
    }
    abs_log_return = _log_ratio(col(RATE_COL), col("rate_1")) / sqrt(
        datediff(DATE_COL, "day_1")
    )
    recent_observations = [
        struct(col(f"rate_{offset}").alias("rate"), col(f"day_{offset}").alias("day"))
        for offset in (1, 2, 3)
    ]
    median = when(col("rate_3").isNotNull(), sort_array(array(*recent_observations))[1])
    horizon_volatility = col("usual_move") * sqrt(datediff(DATE_COL, "expected.day"))
    # Allow for tick size: for very small rates, even one tick is a large relative change.
    relative_tick = _TICK / (F.abs("expected.rate") + _TICK)
    return (
        _build_daily_series(rates, quotes)
        .withColumns(lag_columns)
        .withColumn("move", abs_log_return)
        .withColumn("usual_move", _estimate_volatility(col("move")))
        .where(col("first_quote").isNotNull())
        .withColumn("expected", median.otherwise(recent_observations[0]))
        .select(
            *RATE_KEY,
            col("expected.rate").alias("expected_rate"),
            (least(horizon_volatility, lit(_MAX_TOLERANCE)) + relative_tick).alias(
                "tolerance"
            ),
            when(~col("is_stored"), col("first_quote")).alias("loaded_quote"),
        )
    )


def score_quotes(rates: DataFrame, quotes: DataFrame, threshold: float) -> DataFrame:
    """Return one scored row per complete quote; see ``score_suspect_rates``."""
    rate = col(RATE_COL)
    expected_rate = col("expected_rate")
    log10_ratio = _log_ratio(rate, expected_rate) / math.log(10)
    is_decimal_shift = (rint(log10_ratio) >= 1) & (
        F.abs(log10_ratio - rint(log10_ratio)) * math.log(10)
        <= threshold * col("tolerance")
    )
    verdict = (
        when(rate < 0, "negative")
        .when(expected_rate.isNull(), "no_history")
        .when(col("score") <= threshold, "plausible")
        .when(rate == 0, "zero")
        .when(is_decimal_shift, "decimal_shift")
        .otherwise("jump")
    )
    return (
        filter_complete_quotes(quotes)
        .select("quote_id", *RATE_KEY, RATE_COL)
        .distinct()
        .join(_compute_expected_rates(rates, quotes), RATE_KEY, "left")
        .withColumn("score", _log_ratio(rate, expected_rate) / col("tolerance"))
        .select(
            "quote_id",
            *RATE_KEY,
            RATE_COL,
            expected_rate,
            "score",
            verdict.alias("verdict"),
            col("quote_id").eqNullSafe(col("loaded_quote")).alias("would_load"),
        )
        .withColumn("is_suspect", ~col("verdict").isin("plausible", "no_history"))
    )


def score_suspect_rates(
    spark: SparkSession, data_dir: str, threshold: float = 8.0
) -> DataFrame:
    """Score each complete quote by its volatility-scaled deviation from the expected rate.

    Above ``threshold`` its verdict is ``zero``, ``decimal_shift`` or ``jump``; a ``negative`` rate
    is always suspect. ``would_load`` flags the quotes that a first-wins load would select.
    """
    return score_quotes(
        read_rates(spark, data_dir), read_quotes(spark, data_dir), threshold
    )
