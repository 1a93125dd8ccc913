"""Test rounding and comparisons against exact fractions, using synthetic rates of a few ticks.

These rates often produce results exactly on a rounding boundary, where floating-point error
could change the outcome.
"""

import itertools
import math
import random
from decimal import Decimal
from fractions import Fraction
from statistics import mean

import pytest

from ratetide.plans.behavior.clusters import behavior_clusters
from ratetide.plans.behavior.returns import clipped_volatility
from tests.support import assert_rows_equal, make_daily_rates, write_tables

TICKS = [0, 3, 5, 15, 16, 25, 32, 32, 32, 40, 64, 80, 96, 125, 128, -16]


@pytest.fixture(scope="module")
def series():
    rng = random.Random(6)
    levels = [rng.sample(TICKS, 3) for _ in range(1500)]
    # Gains from a start of 64 or 320 ticks are the most likely to end in 5 (a rounding tie).
    levels += [[3, rng.choice([64, 320]), rng.randrange(321, 999)] for _ in range(500)]
    return {
        f"{index:03x}": rng.choices(symbol_levels, k=rng.choice([6, 11, 17, 33, 65]))
        for index, symbol_levels in enumerate(levels)
    }


@pytest.fixture(scope="module")
def data_dir(series, tmp_path_factory):
    rows = []
    for symbol, ticks in series.items():
        rows += make_daily_rates(symbol, [Decimal(count).scaleb(-6) for count in ticks])
    return write_tables(tmp_path_factory.mktemp("ticks"), exchange_rates=rows)


def percent(old, new):
    return Fraction(new - old, old) * 100


def compute_exact_returns(ticks):
    return [percent(old, new) for old, new in itertools.pairwise(ticks) if old]


def compute_exact_streak_gains(ticks):
    grouped_pairs = itertools.groupby(
        itertools.pairwise(ticks), key=lambda pair: pair[1] > pair[0]
    )
    streaks = [
        [new for _, new in pairs] for is_rising, pairs in grouped_pairs if is_rising
    ]
    return [percent(streak[0], streak[-1]) for streak in streaks if streak[0]]


def compute_rounded_means(values_by_symbol, decimal_places):
    scaled_means = {
        symbol: mean(values) * 10**decimal_places
        for symbol, values in values_by_symbol
        if values
    }
    assert (
        sum(value.denominator == 2 for value in scaled_means.values()) >= 5
    ), "too few exact halves"
    return {
        symbol: math.copysign(math.floor(abs(value) + Fraction(1, 2)), value)
        / 10**decimal_places
        for symbol, value in scaled_means.items()
    }


def test_volatility_rounding_matches_exact_arithmetic(spark, series, data_dir):
    abs_returns_by_symbol = (
        (symbol, list(map(abs, compute_exact_returns(ticks))))
        for symbol, ticks in series.items()
    )
    volatility_df = behavior_clusters(spark, data_dir).select(
        "currency_symbol", "avg_daily_volatility"
    )
    assert_rows_equal(
        volatility_df, compute_rounded_means(abs_returns_by_symbol, 5).items()
    )


def test_iterative_clipping_matches_exact_arithmetic(spark, series, data_dir):
    expected = []
    for symbol, ticks in series.items():
        if abs_returns := list(map(abs, compute_exact_returns(ticks))):
            inliers, iterations = abs_returns, 0
            while max(inliers) > (threshold := 5 * mean(inliers)):
                inliers, iterations = [
                    value for value in inliers if value <= threshold
                ], iterations + 1
            outlier_count = len(abs_returns) - len(inliers)
            expected.append((symbol, iterations, outlier_count, float(mean(inliers))))
    volatility_df = clipped_volatility(spark, data_dir).drop(
        "return_count", "raw_volatility"
    )
    assert_rows_equal(volatility_df, expected)
