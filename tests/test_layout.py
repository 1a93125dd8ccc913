"""Tests that daily jobs read and write only the relevant month partitions of the rates table."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from ratetide import defaults
from ratetide.operators.series import split_at_dates
from ratetide.plans.loading.corrections import merge_quotes
from ratetide.plans.loading.steps import load_feed
from ratetide.plans.loading.upkeep import compact_and_describe, compact_rates_table
from ratetide.plans.reporting.history import daily_metrics_table
from ratetide.sources import catalog
from ratetide.sources.files import HadoopFileSystem
from ratetide.sources.inputs import read_rates
from ratetide.sources.warehouse import with_null_source
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_daily_rates,
    make_feed,
    make_df,
    quote,
    run_sql,
    write_tables,
)

# November 2023 to February 2024, with a gap on 20 January.
VALUES = [None if day == 80 else 1 + day % 7 for day in range(110)]
HISTORY = make_daily_rates("AAA", VALUES, date(2023, 11, 1)) + make_daily_rates(
    "BBB", VALUES[3:], date(2023, 11, 4)
)


def append_rates(warehouse, rows):
    warehouse.rates.append(
        with_null_source(make_df(warehouse.spark, "exchange_rates", rows))
    )


def list_rate_files(warehouse) -> set[Path]:
    return set(Path(warehouse.rates.path).rglob("*.parquet"))


def corrupt_other_partitions(warehouse, *months):
    """Corrupt every partition except the given months, so any job that scans one fails."""
    for file in list_rate_files(warehouse):
        if file.parent.name not in [f"rate_month={month}" for month in months]:
            file.write_text("Spoiled by the test.")


@pytest.fixture
def filled(spark, warehouse):
    warehouse.currency.append(
        with_null_source(make_df(spark, "currency", [("AAA", ""), ("BBB", "")]))
    )
    append_rates(warehouse, HISTORY)
    return warehouse


def test_load_scans_only_partitions_for_incoming_dates(spark, filled):
    corrupt_other_partitions(filled, 202402)
    days = ["2004-01-01", "2024-02-01", "2024-02-19", "2052-02-19"]
    feed_df = make_df(
        spark, "rate_feed", make_feed(*(("AAA", "", "9", day) for day in days))
    )
    inserted_df = load_feed(filled, feed_df).rates.select(
        col("rate_date").cast("string")
    )
    assert_rows_equal(inserted_df, [(day,) for day in days if day != "2024-02-01"])


def test_load_is_idempotent_for_date_in_gregorian_cutover_gap(spark, warehouse):
    feed_df = make_df(spark, "rate_feed", make_feed(("AAA", "", "1", "1582-10-10")))
    assert [load_feed(warehouse, feed_df).rates.count() for _ in range(2)] == [1, 0]


def test_correction_to_deployed_table_rewrites_one_partition(spark, filled):
    catalog.deploy(filled, "corrected")
    files_before = list_rate_files(filled)
    merge_quotes(
        filled, make_df(spark, "incoming_rates", [quote(1, "AAA", "2023-12-05", 99)])
    )
    new_files = list_rate_files(filled) - files_before
    assert {file.parent.name for file in new_files} == {"rate_month=202312"}
    assert sum(pq.read_metadata(file).num_rows for file in new_files) == 1 + 2 * 31
    stats_df = spark.sql(
        "SELECT count(*), max(exchange_rate) FROM corrected.exchange_rates"
    )
    assert_rows_equal(stats_df, [(len(HISTORY), 99)])


def test_metrics_table_updates_incrementally_from_saved_totals(spark, filled, tmp_path):
    daily_metrics_table(spark, filled.root, filled.root)
    new_rates = make_daily_rates("AAA", [8, 9], date(2024, 3, 1)) + make_daily_rates(
        "NEW", [1, 2], date(2024, 3, 1)
    )
    append_rates(filled, new_rates)
    corrupt_other_partitions(filled, 202403)
    result_df = daily_metrics_table(spark, filled.root, filled.root)
    full_data_dir = write_tables(tmp_path / "whole", exchange_rates=HISTORY + new_rates)
    assert_matches_sql(result_df, daily_metrics_table, full_data_dir)


def test_compaction_preserves_rows_and_leaves_one_file_per_partition(
    spark, any_dir, warehouse
):
    for batch_df in split_at_dates(read_rates(spark, any_dir), defaults.UPDATE_DAYS):
        warehouse.rates.append(with_null_source(batch_df))
    result_df = compact_and_describe(warehouse)
    monthly_query = """
        SELECT date_trunc('month', rate_date)::DATE, count(*), count(DISTINCT currency_symbol),
               sum(exchange_rate), 1
        FROM exchange_rates GROUP BY 1"""
    assert_rows_equal(
        result_df.drop("files_before"), run_sql(monthly_query, any_dir).fetchall()
    )
    assert_rows_equal(
        result_df.where("files_before > 1").select("rate_month"), [(date(2025, 6, 1),)]
    )
    assert len(list_rate_files(warehouse)) == result_df.count()


def test_compaction_is_restartable_and_rewrites_only_fragmented_partitions(
    spark, filled, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError("stopped by the test")

    append_rates(filled, new_rates := make_daily_rates("AAA", [1], date(2024, 2, 25)))
    files_before = list_rate_files(filled)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopFileSystem, "publish", raise_interrupted)
        compact_rates_table(spark, filled.root, filled.root)
    assert list_rate_files(filled) == files_before
    for _ in range(2):
        compact_rates_table(spark, filled.root, filled.root)
        assert [
            file.parent.name for file in list_rate_files(filled) - files_before
        ] == ["rate_month=202402"]
        assert_rows_equal(read_rates(spark, filled.root), HISTORY + new_rates)
