"""Tests on small synthetic inputs with hand-calculated results, covering ties, zeros and nulls."""

from datetime import date
from decimal import Decimal

import pytest

from ratetide.jobs import all_jobs
from tests.support import (
    assert_rows_equal,
    make_daily_rates,
    make_feed,
    quote,
    write_tables,
)

JOBS = all_jobs()
JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
DOWN = "Reverting/Downward"


def jan(day):
    return date(2024, 1, day)


def feb(day):
    return date(2024, 2, day)


DELIVERY_TABLES = {
    "currency": [("AAA", "Crown"), ("ZER", None), ("NIL", "Unused")],
    "exchange_rates": make_daily_rates("AAA", [2, 4, None, 6])
    + make_daily_rates("ZER", [0]),
    "rate_feed": [
        *make_feed(
            ("AAA", "Crown", "2.0000004", "2024-01-01"),
            ("AAA", "crown", "3", "2024-01-01 10:00:00"),
            ("ZER", "NA", "1", "2024-01-01"),
            ("NA", "Crown", "junk", None),
        ),
        *make_feed(
            ("NEW", "Mark", "0.0000004", "2024-01-05"),
            ("NEW", "Mark ", "0", "2024-01-05"),
            ("AAA", "Crown", "1", "2024-02-30"),
            first_id=10,
        ),
        *make_feed(
            ("AAA", None, "", "2024-01-09"),
            ("LONG", None, "1", "2024-01-09"),
            first_id=20,
        ),
    ],
    "incoming_rates": [
        quote(1, "AAA", "2024-01-03 18:00", 3),
        quote(2, "AAA", "2024-01-03 09:00", 5),
        *[quote(3, "aaa", "2024-01-03 09:00", 1)] * 2,
        quote(4, "aaa", "2024-01-03 10:00", None),
        quote(5, "AAA ", "2024-01-03 09:00", 1),
        quote(6, None, "2024-01-03 09:00", 1),
        quote(7, "ZER", "2024-01-02 09:00", 0),
    ],
}

# Series start on 29 January. TWO's rates are double ONE's, so they tie on every metric.
SERIES_TABLES = {
    "currency": [("ONE", "Crown"), ("NIL", None)],
    "exchange_rates": [
        *make_daily_rates("ONE", [1, 2, 4, 8, 4, 2, 3], jan(29)),
        *make_daily_rates("TWO", [2, 4, 8, 16, 8, 4, 6], jan(29)),
        *make_daily_rates("ZER", [-1, 0, 1, 0], jan(29)),
        *make_daily_rates("FLT", [5, 5, None, 5], jan(29)),
    ],
}


def for_both_symbols(*rows):
    """Return each row for both ONE and TWO, replacing the ``...`` placeholder with the symbol."""
    return [
        tuple(symbol if value is ... else value for value in row)
        for symbol in ("ONE", "TWO")
        for row in rows
    ]


SHARED_RETURNS = [(jan(30), 100.0), (jan(31), 100.0), (feb(1), 100.0)]
SHARED_RETURNS += [(feb(2), -50.0), (feb(3), -50.0), (feb(4), 50.0)]
EXPECTED_SERIES_RESULTS = {
    "zero_divisor_rows": [
        ("ZER", jan(30), 0, -1, "streak"),
        ("ZER", jan(31), 1, 0, "return"),
    ],
    "momentum_with_base_day": for_both_symbols((..., 2, 375.0, 1)),
    "falling_momentum": for_both_symbols(
        ("length", ..., 1, 3.0, -50.0), ("change", ..., 1, 3.0, -50.0)
    ),
    "monthly_momentum_leaders": for_both_symbols((FEBRUARY, ..., 2, 150.0, 1)),
    "longest_streaks": [
        ("ONE", jan(30), feb(1), "Crown", 4, 300.0, 1),
        ("TWO", jan(30), feb(1), None, 4, 300.0, 1),
        ("ZER", jan(30), jan(31), None, 3, None, 3),
        *[
            ("ONE", feb(4), feb(4), "Crown", 2, 0.0, 4),
            ("TWO", feb(4), feb(4), None, 2, 0.0, 4),
        ],
    ],
    "open_streaks": for_both_symbols((..., feb(4), feb(4), 2, 0.0, 4, False)),
    "streak_continuation": [(2, 0, 2, 3, 1.0), (3, 1, 0, 2, 2 / 3), (4, 2, 0, 0, 0.0)],
    "daily_returns": [
        *for_both_symbols(*((..., day, pct, 1) for day, pct in SHARED_RETURNS)),
        *[("ZER", jan(30), -100.0, 1), ("ZER", feb(1), -100.0, 1)],
        *[("FLT", jan(30), 0.0, 1), ("FLT", feb(1), 0.0, 2)],
    ],
    "daily_top_movers": [
        *for_both_symbols(
            *((day, ..., "gainer", pct, 1) for day, pct in SHARED_RETURNS if pct > 0)
        ),
        *for_both_symbols(
            (feb(2), ..., "loser", -50.0, 1), (feb(3), ..., "loser", -50.0, 1)
        ),
        *[(jan(30), "ZER", "loser", -100.0, 1), (feb(1), "ZER", "loser", -100.0, 1)],
    ],
    "monthly_behavior_clusters": [
        *for_both_symbols((..., JANUARY, 2, 100.0, 1.0, "Volatile", "Trending Up")),
        *for_both_symbols((..., FEBRUARY, 4, 62.5, 0.5, "Volatile", "Neutral")),
        *[
            ("ZER", month, 1, 100.0, 0.0, "Volatile", DOWN)
            for month in (JANUARY, FEBRUARY)
        ],
        *[("FLT", month, 1, 0.0, 0.0, "Stable", DOWN) for month in (JANUARY, FEBRUARY)],
    ],
    "cluster_transitions": [
        ("Volatile", "Trending Up", "Volatile", "Neutral", 2, 1.0),
        *[
            ("Volatile", DOWN, "Volatile", DOWN, 1, 1.0),
            ("Stable", DOWN, "Stable", DOWN, 1, 1.0),
        ],
    ],
    "cluster_momentum_profile": [
        ("Volatile", "Trending Up", 2, 4, 3.0, 150.0),
        *[("Volatile", DOWN, 1, 0, None, None), ("Stable", DOWN, 1, 0, None, None)],
    ],
    "counter_trend_rebounds": for_both_symbols((..., 2, 1, -50.0, 0.0)),
}


@pytest.mark.parametrize("name", EXPECTED_SERIES_RESULTS)
def test_series_job_returns_expected_rows(spark, tmp_path, name):
    assert_rows_equal(
        JOBS[name](spark, write_tables(tmp_path, **SERIES_TABLES)),
        EXPECTED_SERIES_RESULTS[name],
    )


def test_coverage_includes_future_rates_and_currencies_without_rates(spark, tmp_path):
    assert_rows_equal(
        JOBS["currency_coverage"](
            spark, write_tables(tmp_path, **DELIVERY_TABLES), jan(3)
        ),
        [
            ("AAA", "Crown", 3, 1, jan(1), jan(4), 4, 1),
            ("ZER", None, 1, 0, jan(1), jan(1), 0, 2),
            ("NIL", "Unused", 0, 0, None, None, None, None),
        ],
    )


def test_first_row_and_unchanged_rates_start_new_streak_group(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, exchange_rates=make_daily_rates("AAA", [-1, 0, 0, None, 0.5])
    )
    assert_rows_equal(
        JOBS["label_streak_rows"](spark, data_dir),
        [
            *[("AAA", jan(1), -1, None, 0, 1), ("AAA", jan(2), 0, -1, 1, 1)],
            *[("AAA", jan(3), 0, 0, 0, 2), ("AAA", jan(5), Decimal("0.5"), 0, 1, 2)],
        ],
    )


def test_cluster_transitions_do_not_span_months_without_returns(spark, tmp_path):
    rates = make_daily_rates("AAA", [1, 2]) + make_daily_rates("AAA", [3], MARCH)
    data_dir = write_tables(tmp_path, exchange_rates=rates)
    assert JOBS["cluster_transitions"](spark, data_dir).isEmpty()
