"""Tests for jobs called with non-default arguments."""

from datetime import date

import pytest
from ratetide.plans.behavior.returns import market_breadth, rolling_behavior
from ratetide.plans.learning.volatility import forecast_volatility
from ratetide.plans.momentum.evidence import momentum_backtest, smoothed_momentum_ranks
from ratetide.plans.quality.stored import frozen_rates, rate_spikes
from ratetide.plans.reporting.history import top_ten_tenure
from tests.support import assert_rows_equal, make_daily_rates, write_tables


def january(day):
    return date(2024, 1, day)


def test_rolling_window_uses_calendar_days(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, exchange_rates=make_daily_rates("AAA", [1, 2, 1, None, 3])
    )
    result_df = rolling_behavior(spark, data_dir, days=2)
    assert_rows_equal(
        result_df.select(
            "rate_date", "return_count", "volatility_2d", "trend_strength_2d"
        ),
        [
            (january(2), 1, 100.0, 1.0),
            (january(3), 2, 75.0, 0.5),
            (january(5), 1, 200.0, 1.0),
        ],
    )


def test_thresholds_can_be_lowered(spark, edge_dir):
    frozen_df = frozen_rates(spark, edge_dir, min_rows=2).select(
        "currency_symbol", "start_date"
    )
    assert_rows_equal(frozen_df, [("AAA", january(3)), ("DDD", january(3))])
    spikes_df = rate_spikes(spark, edge_dir, factor=1).select("currency_symbol", "kind")
    assert_rows_equal(spikes_df, [("FFF", "too_high"), ("GGG", "too_high")])
    breadth_df = market_breadth(spark, edge_dir, long_streak_rises=2).where(
        "in_long_streak > 0"
    )
    assert_rows_equal(
        breadth_df.select("rate_date", "in_long_streak"), [(january(3), 3)]
    )


def test_top_n_tenure_ends_when_currency_is_outranked(spark, edge_dir):
    assert_rows_equal(
        top_ten_tenure(spark, edge_dir, january(1), january(7), top=1),
        [
            *((symbol, january(2), january(7), 6, 1) for symbol in ("AAA", "DDD")),
            *((symbol, january(2), january(2), 1, 1) for symbol in ("FFF", "GGG")),
        ],
    )


def test_smoothing_ranks_consistent_streaks_above_single_outlier(spark, tmp_path):
    rows = make_daily_rates("NEW", [1, 2, 4]) + make_daily_rates("OLD", [1, 2, 3] * 7)
    result_df = smoothed_momentum_ranks(
        spark, write_tables(tmp_path, exchange_rates=rows), 3
    )
    assert_rows_equal(
        result_df, [("NEW", 1, 100.0, 25.0, 1, 2), ("OLD", 7, 50.0, 35.0, 2, 1)]
    )


def test_backtest_selects_leaders_without_lookahead(spark, tmp_path):
    rows = make_daily_rates("WAS", [1, 2, 4, 3, 2], january(29)) + make_daily_rates(
        "NOW", [1, 2, 2, 3, 12], january(29)
    )
    result_df = momentum_backtest(
        spark, write_tables(tmp_path, exchange_rates=rows), top=1
    )
    assert_rows_equal(result_df, [(date(2024, 2, 1), 1, 0, -50.0, 2, 1, 225.0)])


def test_forecast_supports_future_month(spark, edge_dir):
    rows = forecast_volatility(
        spark, edge_dir, date(2024, 2, 15), only_observed=False
    ).collect()
    assert [row.actual_volatility for row in rows] == [None] * 6
    forecasts = {row.currency_symbol: row.predicted_volatility for row in rows}
    assert forecasts["EEE"] == pytest.approx(100)
