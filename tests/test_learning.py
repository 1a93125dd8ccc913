"""Tests for ML jobs against brute-force references, holdout data and synthetic series."""

import itertools
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest

from ratetide import defaults
from ratetide.operators.hidden_states import viterbi_decode
from ratetide.operators.similarity import find_similar_pairs
from ratetide.plans.learning.groups import (
    co_moving_currencies,
    kmeans_behavior_clusters,
)
from ratetide.plans.learning.regimes import (
    aggregate_return_segments,
    learn_behavior_regimes,
)
from ratetide.plans.learning.rises import predict_next_rise
from ratetide.plans.learning.suspects import score_suspect_rates
from ratetide.plans.learning.volatility import forecast_volatility
from ratetide.sources.inputs import read_rates
from tests.support import (
    assert_rows_equal,
    make_daily_rates,
    quote,
    read_rows,
    collect_rows,
    run_sql,
    write_tables,
)

JUNE = defaults.MONTH_START
STEPS_CTE = "WITH rates AS (FROM exchange_rates), $steps"


def write_rates_changed_from(cutoff_date, data_dir, output_dir):
    rows = [
        (
            symbol,
            rate_date,
            rate * (1 + rate_date.day % 3) if rate_date >= cutoff_date else rate,
        )
        for symbol, rate_date, rate in read_rows(data_dir, "exchange_rates")
    ]
    return write_tables(output_dir, exchange_rates=rows)


def close_pairs(ids, vectors, threshold):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    index_pairs = np.argwhere(similarities >= threshold)
    return [
        (ids[i], ids[j], float(similarities[i, j]))
        for i, j in index_pairs
        if ids[i] < ids[j]
    ]


def test_kmeans_matches_ten_lloyd_iterations(spark, any_dir):
    query = f"""{STEPS_CTE}, periods AS (SELECT *, 1 AS period FROM returns), $behavior
        SELECT currency_symbol, avg_daily_volatility, net_trend_strength FROM behavior"""
    metrics = run_sql(query, any_dir).fetchall()
    volatility, trend = np.array([row[1:] for row in metrics]).T
    features = np.column_stack([np.log1p(volatility), trend])
    features /= features.std(axis=0)
    labels = initial_labels = 1 + (trend < 0.6) + (trend < 0.5) + 3 * (volatility > 1)
    for _ in range(10):
        cluster_ids = np.unique(labels)
        centroids = np.array(
            [features[labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
        )
        labels = cluster_ids[
            ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        ]
    expected = [
        (*row, int(initial), int(final))
        for row, initial, final in zip(metrics, initial_labels, labels)
    ]
    assert_rows_equal(kmeans_behavior_clusters(spark, any_dir), expected)


def test_kmeans_keeps_identical_currencies_in_initial_cluster(spark, tmp_path):
    rows = [row for symbol in "ABC" for row in make_daily_rates(symbol, [3, 4, 3, 5])]
    result_df = kmeans_behavior_clusters(
        spark, write_tables(tmp_path, exchange_rates=rows)
    )
    assert [row[3:] for row in collect_rows(result_df)] == [(4, 4)] * 3


def test_co_moving_pairs_match_brute_force(spark, any_dir):
    query = f"""{STEPS_CTE}
        SELECT currency_symbol, list(rate_date - DATE '2025-04-01'), list(pct_change) FROM returns
        WHERE rate_date BETWEEN '2025-04-01' AND '2025-06-30' AND pct_change <> 0
        GROUP BY 1 HAVING count(*) >= 30"""
    returns = run_sql(query, any_dir).fetchall()
    vectors = np.zeros((len(returns), 91))
    for vector, (_, day_offsets, pct_changes) in zip(vectors, returns):
        vector[day_offsets] = pct_changes
    expected = close_pairs([row[0] for row in returns], vectors, 0.95)
    assert expected
    assert_rows_equal(co_moving_currencies(spark, any_dir), expected)


def test_similar_pairs_are_returned_once_for_densely_clustered_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((240, 30))
    vectors[:80] = vectors[0] + 0.2 * rng.standard_normal((80, 30))
    vectors[-2:] = vectors[-3] * [[2], [-1]]
    ids = [str(i) for i in range(len(vectors))]
    vectors_df = spark.createDataFrame(
        pa.table({"id": ids, "vector": vectors.tolist()})
    )
    assert_rows_equal(
        find_similar_pairs(vectors_df, 30, 0.95, bucket_size=12),
        close_pairs(ids, vectors, 0.95),
    )


def test_every_row_in_scoring_period_gets_rise_probability(spark, any_dir):
    result_df = predict_next_rise(spark, any_dir)
    query = f"""{STEPS_CTE} SELECT currency_symbol, rate_date, exchange_rate > prev_rate
        FROM steps WHERE n > 1 AND rate_date >= '{JUNE}'"""
    assert_rows_equal(
        result_df.drop("rise_probability"), run_sql(query, any_dir).fetchall()
    )
    assert all(0 <= row[3] <= 1 for row in collect_rows(result_df))


def test_rise_probabilities_beat_base_rate_without_lookahead(
    spark, sample_dir, tmp_path
):
    root = str(tmp_path / "warehouse")
    predictions = collect_rows(predict_next_rise(spark, sample_dir, root=root))
    query = f"""{STEPS_CTE}
        SELECT avg((exchange_rate > prev_rate)::INT) FROM steps WHERE rate_date < '{JUNE}'"""
    [(base_rate,)] = run_sql(query, sample_dir).fetchall()
    labels, probabilities = np.array([row[2:] for row in predictions]).T
    assert np.mean((probabilities - labels) ** 2) <= 0.97 * np.mean(
        (base_rate - labels) ** 2
    )

    assert_rows_equal(
        predict_next_rise(spark, sample_dir, root=root, retrain=False), predictions
    )
    cutoff_date = date(2025, 6, 10)
    perturbed_df = predict_next_rise(
        spark, write_rates_changed_from(cutoff_date, sample_dir, tmp_path / "data")
    )
    assert_rows_equal(
        perturbed_df.where(perturbed_df.rate_date <= cutoff_date).drop("rose"),
        [
            (symbol, rate_date, prob)
            for symbol, rate_date, _, prob in predictions
            if rate_date <= cutoff_date
        ],
    )


def test_forecast_covers_currencies_with_returns_before_and_during_month(
    spark, any_dir
):
    result_df = forecast_volatility(spark, any_dir)
    query = f"""{STEPS_CTE}
        SELECT currency_symbol,
               avg(abs(pct_change)) FILTER (date_trunc('month', rate_date) = '{JUNE}') AS actual
        FROM returns GROUP BY 1 HAVING min(rate_date) < '{JUNE}' AND actual IS NOT NULL"""
    assert_rows_equal(
        result_df.drop("predicted_volatility"), run_sql(query, any_dir).fetchall()
    )
    assert all(0 <= row[2] < float("inf") for row in collect_rows(result_df))


def test_forecasts_beat_constant_baseline_without_lookahead(
    spark, sample_dir, tmp_path
):
    root = str(tmp_path / "warehouse")
    forecasts = collect_rows(forecast_volatility(spark, sample_dir, root=root))
    query = f"""{STEPS_CTE} SELECT currency_symbol, avg(abs(pct_change))
        FROM returns WHERE rate_date < '{JUNE}' GROUP BY 1"""
    historical_volatility = dict(run_sql(query, sample_dir).fetchall())
    baseline = np.median([historical_volatility[row[0]] for row in forecasts])
    actual, predicted = np.array([row[1:] for row in forecasts]).T
    assert np.median(abs(predicted - actual)) <= 0.75 * np.median(
        abs(baseline - actual)
    )

    assert_rows_equal(
        forecast_volatility(spark, sample_dir, root=root, retrain=False), forecasts
    )
    perturbed_dir = write_rates_changed_from(JUNE, sample_dir, tmp_path / "data")
    perturbed_df = forecast_volatility(spark, perturbed_dir).drop("actual_volatility")
    assert_rows_equal(
        perturbed_df, [(symbol, forecast) for symbol, _, forecast in forecasts]
    )


def test_scoring_requires_trained_model(spark, sample_dir):
    with pytest.raises(LookupError, match="no model"):
        predict_next_rise(spark, sample_dir, retrain=False)


def test_viterbi_decode_matches_brute_force():
    lengths = np.array([6, 1, 4, 7, 2])
    switch_cost = 0.8
    emission_scores = np.random.default_rng(3).normal(size=(lengths.sum(), 3))

    def find_best_path(scores):
        paths = np.array(list(itertools.product(range(3), repeat=len(scores))))
        switch_counts = np.count_nonzero(np.diff(paths), axis=1)
        return paths[
            np.argmax(
                scores[range(len(scores)), paths].sum(axis=1)
                - switch_cost * switch_counts
            )
        ]

    expected = np.concatenate(
        [
            find_best_path(scores)
            for scores in np.split(emission_scores, lengths.cumsum()[:-1])
        ]
    )
    assert (
        viterbi_decode(emission_scores, lengths, switch_cost).tolist()
        == expected.tolist()
    )


def test_random_walks_and_frozen_rates_are_classified_as_calm(spark, tmp_path):
    rng = np.random.default_rng(4)
    rows = make_daily_rates("PEG", [7] * 400)
    for symbol in map(str, range(20)):
        rows += make_daily_rates(
            symbol, 100 * np.exp(np.cumsum(rng.normal(0, 0.005, 400)))
        )
    periods = learn_behavior_regimes(
        spark, write_tables(tmp_path, exchange_rates=rows)
    ).collect()
    assert [period.regime for period in periods if period.currency_symbol == "PEG"] == [
        "calm"
    ]
    calm_count = sum(
        period.return_count for period in periods if period.regime == "calm"
    )
    assert calm_count >= 0.95 * len(rows)


def test_multi_decade_history_is_decoded_as_one_series(spark, tmp_path):
    rng, rows = np.random.default_rng(5), []
    for symbol in map(str, range(12)):
        rows += make_daily_rates(
            symbol, 100 * np.exp(np.cumsum(rng.normal(0, 0.003, 10_011)))
        )
    data_dir = write_tables(tmp_path, exchange_rates=rows)
    assert aggregate_return_segments(read_rates(spark, data_dir), 1).count() == 12
    assert learn_behavior_regimes(spark, data_dir).where("return_count <= 10").isEmpty()


def test_regime_periods_cover_every_return_once(spark, any_dir):
    periods = (
        learn_behavior_regimes(spark, any_dir)
        .orderBy("currency_symbol", "period")
        .collect()
    )
    query = f"""{STEPS_CTE}
        SELECT currency_symbol, list(rate_date ORDER BY rate_date) FROM returns GROUP BY 1"""
    uncovered_dates = dict(run_sql(query, any_dir).fetchall())
    for period in periods:
        dates = uncovered_dates[period.currency_symbol]
        assert (period.start_date, period.end_date) == (
            dates[0],
            dates[period.return_count - 1],
        )
        del dates[: period.return_count]
    assert not any(uncovered_dates.values())


def test_synthetic_regimes_are_recovered_across_volatility_levels(spark, tmp_path):
    rng = np.random.default_rng(2)
    start = date(2020, 1, 1)
    rows = []
    true_regimes = {}
    drift_and_stddev = {"calm": (0, 1), "turbulent": (0, 5), "trending": (1, 0.7)}
    for symbol in map(str, range(30)):
        regimes = np.repeat(rng.permutation(["calm", "calm", *drift_and_stddev]), 110)
        returns = rng.normal(
            *np.array([drift_and_stddev[regime] for regime in regimes]).T
        )
        rows += make_daily_rates(
            symbol, 100 * np.exp(np.cumsum(returns * 10 ** rng.uniform(-3, -2))), start
        )
        true_regimes[symbol] = regimes
    periods = learn_behavior_regimes(
        spark, write_tables(tmp_path, exchange_rates=rows)
    ).collect()
    correct_count = 0
    for period in periods:
        day_slice = slice(
            (period.start_date - start).days, (period.end_date - start).days + 1
        )
        correct_count += np.sum(
            true_regimes[period.currency_symbol][day_slice] == period.regime
        )
    assert correct_count >= 0.85 * len(rows)


def test_every_complete_quote_is_scored_once(spark, any_dir):
    result_df = score_suspect_rates(spark, any_dir).select("quote_id", "would_load")
    query = """WITH $quotes
        SELECT quote_id, quote_id IN (SELECT quote_id FROM absent_days) FROM quotes"""
    assert_rows_equal(result_df, run_sql(query, any_dir).fetchall())


def test_tenfold_errors_are_detected_with_few_false_positives(
    spark, sample_dir, tmp_path
):
    def is_corrupted(quote_id):
        return quote_id % 53 == 0

    # Inject synthetic errors by multiplying some of the rates by 10.
    quotes = [
        (
            quote_id,
            symbol,
            quoted_at,
            rate * 10 if rate and is_corrupted(quote_id) else rate,
            received_at,
        )
        for quote_id, symbol, quoted_at, rate, received_at in read_rows(
            sample_dir, "incoming_rates"
        )
    ]
    rates = read_rows(sample_dir, "exchange_rates")
    data_dir = write_tables(tmp_path, exchange_rates=rates, incoming_rates=quotes)
    scored = score_suspect_rates(spark, data_dir).collect()
    assert (
        np.mean([row.is_suspect for row in scored if is_corrupted(row.quote_id)]) >= 0.9
    )
    assert (
        np.mean([row.is_suspect for row in scored if not is_corrupted(row.quote_id)])
        <= 0.03
    )


def test_quotes_are_scored_against_per_currency_volatility(spark, tmp_path):
    start = date(2025, 7, 1) - timedelta(days=60)
    rates = make_daily_rates("LOW", [100, 100.1] * 30, start) + make_daily_rates(
        "HIG", [105, 100] * 30, start
    )
    cases = [
        ("LOW", 110, "jump"),
        ("HIG", 110, "plausible"),
        ("LOW", 1001, "decimal_shift"),
        ("LOW", Decimal("1.001"), "decimal_shift"),
        ("LOW", 0, "zero"),
        ("HIG", -100, "negative"),
        ("NEW", 1, "no_history"),
    ]
    quotes = [
        quote(quote_id, symbol, "2025-07-01", rate)
        for quote_id, (symbol, rate, _) in enumerate(cases)
    ]
    data_dir = write_tables(tmp_path, exchange_rates=rates, incoming_rates=quotes)
    verdicts_df = score_suspect_rates(spark, data_dir).select("quote_id", "verdict")
    assert_rows_equal(
        verdicts_df, [(quote_id, case[2]) for quote_id, case in enumerate(cases)]
    )
