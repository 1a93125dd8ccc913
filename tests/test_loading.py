"""Tests for loads, corrections and the daily run. All records, valid or not, are synthetic."""

import os
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from ratetide.plans.loading import steps
from ratetide.plans.loading.corrections import (
    fill_currency_names,
    upsert_rate_corrections,
)
from ratetide.plans.loading.feed import (
    load_currency,
    load_exchange_rates,
    quarantine_feed_rows,
)
from ratetide.sources.warehouse import ConstraintError, Warehouse
from ratetide.streaming.loads import stream_load_rates
from tests.support import (
    HEADER,
    assert_rows_equal,
    make_daily_rates,
    make_feed,
    make_df,
    quote,
    collect_rows,
    write_tables,
)

DAY = date(2024, 1, 2)
DIRTY_FEED = make_feed(
    ("USD", "US Dollar", "1.2345675", "2024-01-02"),
    ("USD", "Dollar US", "9.9", "2024-01-02 10:00:00"),
    ("XXX", "", "0.0000004", "2024-01-02"),
    ("", "none", "1.0", "2024-01-02"),
    ("NAX", "NA", "NaN", "2024-01-02"),
    ("BIG", "B", "1234567890123.5", "2024-01-03"),
    ("BAD", "B", "abc", "2024-01-03"),
    ("DTE", "B", "1", "2024-13-03"),
    ("LONG", "B", "1", "2024-01-03"),
    ("NAM", "x" * 256, "1", "2024-01-03"),
    ("XXX", "Named later", "7", "2024-01-02"),
)
LOADED_CURRENCIES = [
    *[
        ("USD", "US Dollar", 1, "record"),
        ("XXX", None, 3, "record"),
        ("NAX", None, 5, "record"),
    ],
    *[("BIG", "B", 6, "record"), ("BAD", "B", 7, "record"), ("DTE", "B", 8, "record")],
]
LOADED_RATES = [
    ("USD", DAY, Decimal("1.234568"), 1, "record"),
    ("XXX", DAY, 0, 3, "record"),
]
RISING_FILE = f"{HEADER}\nAAA,Crown,1,2024-01-01\nAAA,Crown,2,2024-01-02\nAAA,Crown,3,2024-01-03\n"


@pytest.fixture
def dirty_feed(spark):
    return make_df(spark, "rate_feed", DIRTY_FEED)


def stop(*_):
    raise InterruptedError("stopped by the test")


def collect_stored_rows(warehouse):
    table_names = (
        "currency",
        "rates",
        "feed_quarantine",
        "file_quarantine",
        "quote_quarantine",
    )
    return {
        name: sorted(collect_rows(getattr(warehouse, name).read()), key=str)
        for name in table_names
    }


def test_load_keeps_first_record_per_key_and_quarantines_invalid_records(
    warehouse, dirty_feed
):
    steps.load_feed(warehouse, dirty_feed)
    assert_rows_equal(warehouse.currency.read(), LOADED_CURRENCIES)
    assert_rows_equal(warehouse.rates.read(), LOADED_RATES)
    assert_rows_equal(
        warehouse.feed_quarantine.read().select(
            "row_id", "reason", "outcome", "exchange_rate"
        ),
        [
            (4, "no_currency", "dropped", "1.0"),
            (5, "no_rate", "dropped", "NaN"),
            (6, "rate_overflow", "rejected", "1234567890123.5"),
            (7, "bad_rate", "rejected", "abc"),
            (8, "bad_date", "rejected", "1"),
            (9, "long_symbol", "rejected", "1"),
            (10, "long_name", "rejected", "1"),
        ],
    )


def test_strict_load_commits_nothing_when_records_are_rejected(
    spark, warehouse, dirty_feed
):
    with pytest.raises(ConstraintError, match="strict load"):
        steps.load_feed(warehouse, dirty_feed, strict=True)
    assert warehouse.currency.is_new() and warehouse.rates.is_new()
    steps.load_feed(warehouse, make_df(spark, "rate_feed", DIRTY_FEED[:5]), strict=True)
    assert_rows_equal(warehouse.rates.read(), LOADED_RATES)


def test_load_interrupted_between_commits_completes_on_restart(
    warehouse, dirty_feed, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(steps, "commit_rates", stop)
        steps.load_feed(warehouse, dirty_feed)
    assert_rows_equal(warehouse.currency.read(), LOADED_CURRENCIES)
    assert warehouse.rates.is_new()

    load_result = steps.load_feed(warehouse, dirty_feed)
    assert load_result.currencies.isEmpty()
    assert_rows_equal(warehouse.rates.read(), LOADED_RATES)


@pytest.mark.parametrize(
    "job",
    [
        load_currency,
        load_exchange_rates,
        quarantine_feed_rows,
        fill_currency_names,
        upsert_rate_corrections,
    ],
)
def test_job_is_idempotent(spark, awkward_dir, warehouse, job):
    job(spark, awkward_dir, root=warehouse.root)
    after_first_run = collect_stored_rows(warehouse)
    job(spark, awkward_dir, root=warehouse.root)
    assert collect_stored_rows(warehouse) == after_first_run


def test_upsert_uses_latest_quote_per_day(spark, tmp_path, warehouse):
    data_dir = write_tables(
        tmp_path / "data",
        currency=[("AAA", None)],
        exchange_rates=make_daily_rates("AAA", [1, 2]),
        incoming_rates=[
            quote(1, "AAA", "2024-01-02 18:00", 5),
            quote(2, "AAA", "2024-01-02 09:00", 6),
            quote(3, "AAA", "2024-01-03 09:00", 7),
            quote(4, "AAA", "2024-01-03 09:00", 8),
            quote(5, "AAA", "2024-01-01 09:00", None),
            *[quote(6, "aaa", "2024-01-01 09:00", 9)] * 2,
        ],
    )
    merged_df = upsert_rate_corrections(spark, data_dir, warehouse.root)
    assert_rows_equal(
        merged_df.select("merge_action", "exchange_rate", "old_rate"),
        [("kept", 1, 1), ("updated", 5, 2), ("inserted", 8, None)],
    )
    quarantined_df = warehouse.quote_quarantine.read().select("quote_id", "reason")
    assert_rows_equal(quarantined_df, [(5, "incomplete"), (6, "unknown_symbol")])


def test_dry_run_does_not_modify_source_warehouse(spark, warehouse, dirty_feed):
    steps.load_feed(warehouse, dirty_feed)
    scratch_warehouse = Warehouse.over(spark, warehouse.root)
    steps.load_feed(
        scratch_warehouse,
        make_df(spark, "rate_feed", make_feed(("USD", "", "2", "2024-01-03"))),
    )
    assert scratch_warehouse.rates.read().count() == 3
    assert_rows_equal(warehouse.rates.read(), LOADED_RATES)


def test_jobs_sharing_warehouse_report_only_their_own_rows(spark, tmp_path, warehouse):
    data_dir = write_tables(
        tmp_path / "data",
        currency=[("AAA", None)],
        rate_feed=make_feed(
            ("NEW", "Mark", "1", "2024-01-02"), ("AAA", "Crown", "2", "2024-01-02")
        ),
        incoming_rates=[
            quote(1, "AAA", "2024-01-02 09:00", 3),
            quote(7, "AAA", "2024-01-03", 4),
        ],
    )
    load_exchange_rates(spark, data_dir, warehouse.root)
    currencies_df = fill_currency_names(spark, data_dir, warehouse.root)
    assert_rows_equal(currencies_df, [("AAA", "Crown", 2), ("NEW", "Mark", None)])
    streamed_df = stream_load_rates(spark, data_dir, warehouse.root)
    assert_rows_equal(streamed_df, [("AAA", date(2024, 1, 3), 4, 7)])
    loaded_df = load_exchange_rates(spark, data_dir, warehouse.root)
    assert_rows_equal(
        loaded_df.select("exchange_rate", "source_row_id"), [(1, 1), (2, 2), (4, None)]
    )
