"""Tests for large and skewed tables: hot key splitting, limit pushdown and minimal shuffles."""

import itertools
import random
from datetime import date

import pyarrow as pa
import pytest

from ratetide import session
from ratetide.operators.chunks import chunk_hot_keys, with_lag
from ratetide.operators.long_streaks import long_series_streaks
from ratetide.operators.ranking import with_ranks
from ratetide.plans.behavior.returns import daily_top_movers
from ratetide.plans.learning.suspects import score_suspect_rates
from ratetide.plans.momentum.rankings import falling_momentum, monthly_momentum_leaders
from ratetide.plans.momentum.streaks import longest_streaks, open_streaks
from ratetide.plans.quality.constraints import constraint_violations, orphan_rates
from ratetide.plans.quality.deliveries import (
    approx_feed_cardinality,
    ignored_corrections,
)
from ratetide.plans.quality.stored import frozen_rates
from ratetide.plans.reporting.history import top_ten_tenure
from ratetide.sources import catalog
from ratetide.sources.inputs import read_quotes, read_rates
from ratetide.sources.warehouse import Warehouse
from ratetide.streaming.alerts import detect_jumps
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_daily_rates,
    make_df,
    collect_rows,
    settings,
    write_tables,
)

DAY = date(2025, 6, 30)
# Disable auto-broadcast and lower the AQE thresholds so a few megabytes behave like a large table.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
}


def get_executed_plan(df) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 10_000}):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def series():
    """Return series for three hot keys and three small ones. One streak spans all of its key's chunks."""
    rng = random.Random(3)
    return {
        "noisy": [rng.randrange(-2, 5) for _ in range(400)],
        "rising": list(range(1, 400)),
        "saw": [step % 70 - 1 for step in range(400)],
        "flat": [5] * 4,
        "single": [1],
        "quiet": [1, 2, 4, 3],
    }


@pytest.fixture(scope="module")
def steps(spark, series):
    """Return the series as randomly ordered rows, a third of which are duplicates of one row."""
    rows = [
        (key, *point) for key, values in series.items() for point in enumerate(values)
    ]
    rows += rows[::9] + rows[-2:] + [rows[100]] * 700
    random.Random(4).shuffle(rows)
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), ["key", "step", "value"])
    )


def compute_streak_stats(values):
    grouped_pairs = itertools.groupby(
        itertools.pairwise(values), key=lambda pair: pair[1] > pair[0]
    )
    runs = [
        [value for _, value in run] for is_rising, run in grouped_pairs if is_rising
    ]
    if not (streaks := [run for run in runs if run[0] != 0]):
        return len(values), 0, None, None, None
    lengths = [len(run) + 1 for run in streaks]
    total_gain_pct = sum((run[-1] - run[0]) / run[0] * 100 for run in streaks)
    return (
        len(values),
        len(streaks),
        max(lengths),
        sum(lengths) / len(streaks),
        total_gain_pct / len(streaks),
    )


def test_only_hot_keys_are_chunked_and_chunk_size_is_bounded(steps):
    chunk_sizes = collect_rows(
        chunk_hot_keys(steps, ["key"], ["step"], 100).groupBy("key", "chunk").count()
    )
    assert {key for key, chunk, _ in chunk_sizes if chunk is not None} == {
        "noisy",
        "rising",
        "saw",
    }
    assert max(size for *_, size in chunk_sizes) < 200


@pytest.mark.parametrize("tasks, busy_rows", [(8, 10_000), (8, 100), (150, 0)])
def test_results_are_independent_of_chunk_boundaries(
    spark, series, steps, tasks, busy_rows
):
    with settings(spark, {"spark.sql.shuffle.partitions": tasks}):
        streaks = collect_rows(
            long_series_streaks(steps, "key", ["step"], "value", busy_rows)
        )
        lagged = collect_rows(
            with_lag(steps, ["key"], ["step"], "value", "before", busy_rows)
        )
    assert_rows_equal(
        streaks,
        [(key, *compute_streak_stats(values)) for key, values in series.items()],
    )
    assert_rows_equal(
        lagged,
        [
            (key, step, value, values[step - 1] if step else None)
            for key, values in series.items()
            for step, value in enumerate(values)
        ],
    )


def test_streak_spans_single_row_chunks(spark):
    values = [3, 1, 2, 4, 8, 7, 9]
    series_df = spark.sql(
        "SELECT 'key' AS key, posexplode(?) AS (step, value)", [values]
    )
    result_df = long_series_streaks(series_df, "key", ["step"], "value", busy_rows=0)
    assert_rows_equal(result_df, [("key", *compute_streak_stats(values))])


def test_rank_is_one_plus_count_of_higher_values(spark):
    rng = random.Random(5)
    wide_range_values = [
        round(rng.gauss(0, 1) * 10 ** rng.randrange(-3, 12), 3) for _ in range(600)
    ]
    values = [*wide_range_values, *[0.0] * 300, -0.0, 1e20]
    ranked_df = with_ranks(
        spark.createDataFrame(pa.table({"value": [*values, None]})), "value"
    )
    expected = [(value, 1 + sum(other > value for other in values)) for value in values]
    assert_rows_equal(ranked_df, [*expected, (None, None)])


def test_previous_day_view_computes_streaks_once(spark, edge_dir):
    catalog.deploy(Warehouse.over(spark, edge_dir), "planned", DAY)
    ranks_df = spark.table("planned.yesterday_report_view")
    assert len(ranks_df.collect()) == 5
    final_plan = get_executed_plan(ranks_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("Window [lag(") == 1


@pytest.mark.parametrize(
    "job",
    [
        longest_streaks,
        falling_momentum,
        monthly_momentum_leaders,
        daily_top_movers,
        top_ten_tenure,
        constraint_violations,
    ],
)
def test_top_n_jobs_use_partial_window_group_limit(spark, sample_dir, job):
    plan_lines = get_executed_plan(job(spark, sample_dir)).splitlines()
    assert any(
        "WindowGroupLimit" in line and line.endswith("Partial") for line in plan_lines
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    assert "LessThanOrEqual(rate_date,2025-06-30)" in get_executed_plan(
        open_streaks(spark, sample_dir)
    )
    assert "currency_name" not in get_executed_plan(
        approx_feed_cardinality(spark, sample_dir)
    )


def test_small_batch_lookup_does_not_shuffle_history(spark, sample_dir):
    keys_df = make_df(spark, "exchange_rates", make_daily_rates("QVD", [1], DAY))
    stored_df = Warehouse.over(spark, sample_dir).rates.near(keys_df)
    assert "hashpartitioning" not in get_executed_plan(stored_df)
    assert "EqualTo(rate_date,2025-06-30)" in get_executed_plan(stored_df)
    assert stored_df.count() == 1


@pytest.fixture(scope="module")
def lopsided_dir(spark, tmp_path_factory):
    """Write skewed synthetic feed records and quotes, a third of which share one symbol and date."""
    source_dir = tmp_path_factory.mktemp("stored")
    write_tables(
        source_dir,
        currency=[("1", None)],
        exchange_rates=make_daily_rates("HOT", [1], DAY),
    )
    data_dir = tmp_path_factory.mktemp("lopsided")
    for name in ("currency", "exchange_rates", "raw_files"):
        (data_dir / f"{name}.parquet").write_bytes(
            (source_dir / f"{name}.parquet").read_bytes()
        )
    skewed_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "id",
        "if(id % 3 = 0, 'HOT', string(id % 1000)) AS symbol",
        "cast(abs(hash(id)) / 1e6 AS decimal(18,6)) AS rate",
        "timestamp_ntz '2025-06-30 12:00' AS moment",
    )
    skewed_df.selectExpr(
        *(
            "id AS row_id",
            "1L AS delivery_id",
            "moment AS delivered_at",
            "symbol AS currency",
        ),
        *(
            "'' AS currency_name",
            "string(rate) AS exchange_rate",
            "string(moment) AS date_text",
        ),
    ).write.parquet(str(data_dir / "rate_feed.parquet"))
    skewed_df.selectExpr(
        *("id AS quote_id", "symbol AS currency_symbol", "moment AS quoted_at"),
        *("rate AS exchange_rate", "moment AS received_at"),
    ).write.parquet(str(data_dir / "incoming_rates.parquet"))
    return str(data_dir)


@pytest.mark.parametrize("job", [ignored_corrections, orphan_rates])
def test_hot_join_key_is_split_when_broadcast_is_disabled(
    spark, lopsided_dir, monkeypatch, job
):
    monkeypatch.setattr(session, "BROADCAST_KEYS", 0)
    with settings(spark, LARGE_DATA_SETTINGS):
        result_df = job(spark, lopsided_dir)
        assert_matches_sql(result_df, job, lopsided_dir)
    assert "skew=true" in get_executed_plan(result_df)


def test_frozen_rates_uses_one_shuffle_one_sort_and_no_aggregation(spark, tmp_path):
    rates = make_daily_rates(
        "AAA", [0, 0, None, 0, 0, 0, 1, *[2] * 4, *[0] * 6]
    ) + make_daily_rates("BBB", [0] * 5)
    frozen_df = frozen_rates(spark, write_tables(tmp_path, exchange_rates=rates))
    plan = get_executed_plan(frozen_df)
    assert_rows_equal(
        frozen_df,
        [
            ("AAA", date(2024, 1, 1), date(2024, 1, 6), 5, 0, False),
            ("AAA", date(2024, 1, 12), date(2024, 1, 17), 6, 0, True),
            ("BBB", date(2024, 1, 1), date(2024, 1, 5), 5, 0, True),
        ],
    )
    assert [plan.count(operator) for operator in ("Exchange", "Sort", "Aggregate")] == [
        1,
        1,
        0,
    ]


def alerts_of(spark, data_dir):
    quotes_df = read_quotes(spark, data_dir).selectExpr("*", "1 AS prev_rate")
    volatility_df = read_rates(spark, data_dir).selectExpr(
        "currency_symbol", "1D AS avg_daily_volatility"
    )
    return detect_jumps(quotes_df, volatility_df, 2.0)


def ranks_with_ties(spark, data_dir):
    tied_df = read_quotes(spark, data_dir).selectExpr(
        "*", "double(hash(currency_symbol)) AS value"
    )
    return with_ranks(tied_df, "value")


@pytest.mark.parametrize(
    "build, size",
    [(alerts_of, 30_000), (score_suspect_rates, 90_000), (ranks_with_ties, 90_000)],
)
def test_row_preserving_joins_split_hot_key(spark, lopsided_dir, build, size):
    with settings(spark, LARGE_DATA_SETTINGS):
        result_df = build(spark, lopsided_dir)
        assert len(collect_rows(result_df)) == pytest.approx(size, abs=5)
    assert "skew=true" in get_executed_plan(result_df)
