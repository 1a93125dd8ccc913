"""Test momentum, clustering and reporting against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from ratetide.operators.behavior import cluster_by_behavior
from ratetide.operators.momentum import leaderboard
from ratetide.operators.streaks import find_streaks
from ratetide.plans.behavior.clusters import (
    behavior_clusters,
    rebased_behavior_clusters,
)
from ratetide.plans.behavior.returns import clipped_volatility
from ratetide.plans.momentum.rankings import momentum_leaderboard
from ratetide.plans.quality.constraints import stored_table_violations
from ratetide.plans.quality.stored import rate_gaps
from tests.samples import EDGE_RATES
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_daily_rates,
    make_df,
    collect_rows,
    write_tables,
)

LAST_DAY = date(2024, 1, 5)
EXPECTED_MOMENTUM = [
    ("AAA", 2.5, 4.5455, 2, 1),
    ("DDD", 2.5, 4.5455, 2, 1),
    ("EEE", 2.0, 0.0, 4, 4),
    ("FFF", 2.0, 0.0, 4, 4),
    ("GGG", 3.0, 0.9901, 1, 3),
]
EXPECTED_CLUSTERS = [
    ("EEE", 100.0, 1.0, "Volatile", "Trending Up"),
    ("AAA", 6.85606, 0.75, "Volatile", "Trending Up"),
    ("DDD", 6.85606, 0.75, "Volatile", "Trending Up"),
    ("FFF", 0.49876, 0.5, "Stable", "Neutral"),
    ("GGG", 0.99212, 0.4, "Stable", "Reverting/Downward"),
    ("BBB", 41.66667, 0.0, "Volatile", "Reverting/Downward"),
]
EXPECTED_REPORT = [
    (LAST_DAY, "AAA", 4.5455, 1, 1),
    (LAST_DAY, "DDD", 4.5455, 1, 1),
    (LAST_DAY, "GGG", 0.9901, 3, 3),
    (LAST_DAY, "EEE", 0.0, 4, None),
    (LAST_DAY, "FFF", 0.0, 4, 4),
]


@pytest.fixture
def rates(spark):
    return make_df(spark, "exchange_rates", EDGE_RATES)


def test_streak_includes_base_day_in_length_but_not_gain(spark):
    streaks_df = find_streaks(
        make_df(spark, "exchange_rates", make_daily_rates("AAA", [1, 2, 3, 3, 9]))
    )
    assert_rows_equal(
        streaks_df.select(
            "streak_length", "base_rate", "start_rate", "perc_change", "is_open"
        ),
        [(3, 1, 2, 50.0, False), (2, 3, 9, 0.0, True)],
    )


def test_currency_on_both_leaderboards_appears_twice(rates):
    assert_rows_equal(leaderboard(rates), EXPECTED_MOMENTUM * 2)


def test_leaderboard_includes_ties_at_cutoff(rates):
    assert_rows_equal(
        leaderboard(rates, top=1).select("currency_symbol"),
        [("AAA",), ("DDD",), ("GGG",)],
    )


def test_clusters_are_sorted_by_trend_then_volatility(rates):
    actual = collect_rows(cluster_by_behavior(rates))
    assert_rows_equal(actual, EXPECTED_CLUSTERS)
    assert [row[1:] for row in actual] == [row[1:] for row in EXPECTED_CLUSTERS]


def test_cluster_assignment_uses_values_rounded_half_away_from_zero(spark):
    rows = make_daily_rates("LOW", [100, "101.000004"]) + make_daily_rates(
        "TIE", [100, "101.000005"]
    )
    clusters_df = cluster_by_behavior(make_df(spark, "exchange_rates", rows))
    assert_rows_equal(
        clusters_df.select(
            "currency_symbol", "avg_daily_volatility", "volatility_cluster"
        ),
        [("LOW", 1.0, "Stable"), ("TIE", 1.00001, "Volatile")],
    )


@pytest.mark.parametrize("job", [momentum_leaderboard, behavior_clusters])
def test_change_from_zero_rate_raises_only_in_strict_mode(spark, tmp_path, job):
    valid_dir = write_tables(tmp_path / "sound", exchange_rates=EDGE_RATES)
    assert_matches_sql(job(spark, valid_dir, strict=True), job, valid_dir)
    zero_rate_dir = write_tables(
        tmp_path / "zero", exchange_rates=make_daily_rates("ZER", [1, 2, -1, 0, 1])
    )
    assert job(spark, zero_rate_dir).collect()
    with pytest.raises(SparkRuntimeException, match="from a rate of 0"):
        job(spark, zero_rate_dir, strict=True).collect()


def test_currency_pegged_to_new_base_has_zero_volatility(spark, tmp_path):
    base_rates = [Decimal(text) for text in ("0.7", "1.1", "1.3", "0.9")]
    rows = make_daily_rates("BAS", base_rates) + make_daily_rates(
        "PEG", [rate * 3 for rate in base_rates]
    )
    clusters_df = rebased_behavior_clusters(
        spark, write_tables(tmp_path, exchange_rates=rows), "BAS"
    )
    assert collect_rows(clusters_df) == [
        ("PEG", 3, 0.0, 0.0, "Stable", "Reverting/Downward")
    ]


def test_iterative_clipping_removes_masked_outliers(spark, tmp_path):
    rows = make_daily_rates("AAA", [1] * 9 + ["1.01", "10.1"])
    volatility_df = clipped_volatility(
        spark, write_tables(tmp_path, exchange_rates=rows)
    )
    assert_rows_equal(volatility_df, [("AAA", 10, 90.1, 2, 2, 0.0)])


def test_rate_gaps_ignores_weekend_only_gaps(spark, tmp_path):
    friday = date(2024, 1, 5)
    rows = make_daily_rates("AAA", [1, None, None, 2, *[None] * 6, 3], friday)
    gaps_df = rate_gaps(spark, write_tables(tmp_path, exchange_rates=rows))
    assert_rows_equal(
        gaps_df, [("AAA", date(2024, 1, 8), date(2024, 1, 15), 6, 4, True)]
    )


def test_counts_violations_of_every_stored_table_constraint(spark, tmp_path):
    rate, rate_date = Decimal(1), LAST_DAY
    data_dir = write_tables(
        tmp_path,
        currency=[("AAA", None), ("AAA", "x" * 256), (None, "none"), ("LONG", "long")],
        exchange_rates=[
            *[("AAA", rate_date, rate), ("AAA", rate_date, None), ("AAA", None, rate)],
            *[
                (None, rate_date, rate),
                ("LONG", rate_date, rate),
                ("NEW", rate_date, rate),
            ],
        ],
    )
    violations_df = stored_table_violations(spark, data_dir)
    assert [row.violations for row in violations_df.collect()] == [1] * 10
    assert_matches_sql(violations_df, stored_table_violations, data_dir)
