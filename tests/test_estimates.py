"""Test that approximate cardinalities and quantiles stay within their documented error bounds."""

import math
from datetime import datetime

from ratetide.plans.behavior.returns import QUANTILES, approx_return_quantiles
from ratetide.plans.quality.deliveries import approx_feed_cardinality
from tests.support import collect_rows, run_sql, write_tables

SORTED_RETURNS_SQL = """
    WITH rates AS (FROM exchange_rates), $steps
    SELECT year(rate_date), list(pct_change ORDER BY pct_change) FROM returns GROUP BY 1"""

EXACT_CARDINALITIES_SQL = """
    WITH keyed AS (
        SELECT delivered_at::DATE AS day, currency, (currency, date_text[:10]) AS key,
               ['', 'NA', 'N/A', 'NaN', 'NULL', 'null'] AS missing
        FROM rate_feed
        WHERE currency NOT IN missing AND date_text NOT IN missing)
    SELECT day, count(*), count(DISTINCT currency), count(DISTINCT key),
           (SELECT count(DISTINCT key) FROM keyed earlier WHERE earlier.day <= keyed.day)
    FROM keyed GROUP BY day ORDER BY day"""


def assert_cardinalities(spark, data_dir):
    approx_rows = sorted(collect_rows(approx_feed_cardinality(spark, data_dir)))
    exact_rows = run_sql(EXACT_CARDINALITIES_SQL, data_dir).fetchall()
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[:2] == exact_row[:2]
        for estimate, count in zip(approx_row[2:], exact_row[2:]):
            assert abs(estimate - count) <= max(0.05 * count, 2)
    return approx_rows


def test_approx_quantiles_are_within_rank_error_bound(spark, any_dir):
    returns_by_year = dict(run_sql(SORTED_RETURNS_SQL, any_dir).fetchall())
    approx_rows = collect_rows(approx_return_quantiles(spark, any_dir))
    assert {row[0]: row[1] for row in approx_rows} == {
        year: len(returns) for year, returns in returns_by_year.items()
    }
    for year, count, *estimates in approx_rows:
        assert estimates == sorted(estimates)
        for probability, estimate in zip(QUANTILES.values(), estimates):
            lower_bound = returns_by_year[year][
                max(math.floor((probability - 0.001) * count), 1) - 1
            ]
            upper_bound = returns_by_year[year][
                min(math.ceil((probability + 0.001) * count) + 1, count) - 1
            ]
            assert (
                lower_bound - 1e-9 * abs(lower_bound)
                <= estimate
                <= upper_bound + 1e-9 * abs(upper_bound)
            )


def test_cardinalities_are_within_five_percent(spark, any_dir):
    assert_cardinalities(spark, any_dir)


def test_duplicates_do_not_affect_estimates_above_sketch_capacity(spark, tmp_path):
    def estimate_cardinalities(dir_name, keys):
        rows = [
            (
                row_id,
                1,
                datetime(2025, 7, 1 + key % 2),
                str(key),
                None,
                None,
                "2025-06-30",
            )
            for row_id, key in enumerate(keys)
        ]
        approx_rows = assert_cardinalities(
            spark, write_tables(tmp_path / dir_name, rate_feed=rows)
        )
        return [row[2:] for row in approx_rows]

    keys = range(90_000)
    assert estimate_cardinalities("once", keys) == estimate_cardinalities(
        "repeated", [*keys[::-3], *keys]
    )
