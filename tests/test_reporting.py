"""Tests for exports, SQL views and history tables."""

import uuid
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from ratetide.operators.totals import (
    month_end_totals,
    refresh_totals,
    compute_totals,
    with_metrics,
)
from ratetide.plans.loading.corrections import upsert_rate_corrections
from ratetide.plans.loading.feed import load_exchange_rates
from ratetide.plans.reporting.history import (
    daily_metrics,
    read_daily_metrics,
    daily_metrics_table,
    daily_rank_snapshots,
    extend_daily_metrics,
    report_backfill,
    report_from_snapshots,
)
from ratetide.sources import catalog
from ratetide.sources.inputs import read_rates
from ratetide.sources.warehouse import Warehouse
from tests.samples import EDGE_RATES
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_daily_rates,
    make_feed,
    make_df,
    quote,
    collect_rows,
    write_tables,
)

EXPORT_HEADER = (
    "report_date,currency_symbol,avg_cons_perc_change,avg_cons_perc_change_rank,"
    "yesterday_avg_cons_perc_change_rank"
)


def january(day):
    return date(2024, 1, day)


def read_lines_by_file(directory):
    return {
        path.name: path.read_text().splitlines() for path in Path(directory).iterdir()
    }


@pytest.fixture
def database():
    return f"test_{uuid.uuid4().hex}"


def test_backfill_overwrites_only_dates_in_range(spark, edge_dir, warehouse, tmp_path):
    report_backfill(spark, edge_dir, january(1), january(4), warehouse.root)
    reports_before = read_lines_by_file(warehouse.dated_reports_folder)
    assert sorted(reports_before) == [f"{january(day)}.csv" for day in (1, 2, 3, 4)]

    other_dir = write_tables(
        tmp_path / "other", exchange_rates=make_daily_rates("NEW", [1, 2, 3])
    )
    report_backfill(spark, other_dir, january(3), january(3), warehouse.root)
    replaced_reports = {"2024-01-03.csv": [EXPORT_HEADER, "2024-01-03,NEW,50.0000,1,1"]}
    assert (
        read_lines_by_file(warehouse.dated_reports_folder)
        == reports_before | replaced_reports
    )


def test_report_reads_previous_day_ranks_from_snapshot(
    spark, edge_dir, warehouse, tmp_path
):
    daily_rank_snapshots(spark, edge_dir, january(4), january(4), warehouse.root)
    single_currency_dir = write_tables(
        tmp_path / "alone", exchange_rates=make_daily_rates("GGG", [100, 101, 102])
    )
    result_df = report_from_snapshots(
        spark, single_currency_dir, january(5), root=warehouse.root
    )
    assert_rows_equal(result_df, [(january(5), "GGG", 0.9901, 1, 3)])


def test_views_reflect_subsequent_loads_and_corrections(
    spark, warehouse, database, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data",
        currency=[("AAA", "Crown")],
        exchange_rates=make_daily_rates("AAA", [1, 2]),
        rate_feed=make_feed(("AAA", "Crown", "3", "2024-01-03")),
        incoming_rates=[quote(1, "AAA", "2024-01-03 12:00", 4)],
    )
    catalog.deploy(
        Warehouse.over(spark, data_dir, warehouse.root), database, january(3)
    )

    def assert_reported_change(pct_change):
        assert_rows_equal(
            spark.table(f"{database}.report_view"),
            [(january(3), "AAA", pct_change, 1, 1)],
        )

    assert_reported_change(0.0)
    load_exchange_rates(spark, data_dir, warehouse.root)
    assert_reported_change(50.0)
    upsert_rate_corrections(spark, data_dir, warehouse.root)
    assert_reported_change(100.0)
    assert spark.table(f"{database}.exchange_rates").count() == 3


def test_rollback_is_idempotent_and_preserves_data(spark, edge_dir, database):
    warehouse = Warehouse.over(spark, edge_dir)
    catalog.rollback(warehouse, database)
    catalog.deploy(warehouse, database)
    catalog.rollback(warehouse, database)
    catalog.rollback(warehouse, database)
    assert spark.catalog.listTables(database) == []
    catalog.deploy(warehouse, database)
    assert_rows_equal(spark.table(f"{database}.exchange_rates"), EDGE_RATES)


def test_table_not_owned_by_warehouse_is_not_replaced_or_dropped(
    spark, warehouse, database
):
    spark.sql(f"CREATE DATABASE {database}")
    spark.range(3).write.saveAsTable(f"{database}.currency")
    with pytest.raises(ValueError, match="not deployed from"):
        catalog.deploy(warehouse, database)
    with pytest.raises(ValueError, match="not deployed from"):
        catalog.rollback(warehouse, database)
    warehouse.refresh_catalog(warehouse.currency)
    assert spark.table(f"{database}.currency").count() == 3


def test_database_name_is_validated_to_prevent_sql_injection(warehouse):
    with pytest.raises(ValueError, match="no database name"):
        catalog.deploy(warehouse, "a`.`b")


def test_metrics_table_appends_only_missing_dates(spark, awkward_dir, warehouse):
    rates_df = read_rates(spark, awkward_dir)
    is_after_cutoff = col("rate_date") > date(2025, 6, 27)
    extend_daily_metrics(warehouse, rates_df.where(~is_after_cutoff))
    assert (
        extend_daily_metrics(warehouse, rates_df).count()
        == rates_df.where(is_after_cutoff).count()
    )
    result_df = daily_metrics_table(spark, awkward_dir, warehouse.root)
    assert_matches_sql(result_df, daily_metrics_table, awkward_dir)


def test_late_arriving_date_is_inserted_without_changing_existing_metrics(
    spark, warehouse
):
    extend_daily_metrics(
        warehouse,
        make_df(spark, "exchange_rates", make_daily_rates("AAA", [1, 2, None, 3])),
    )
    extend_daily_metrics(
        warehouse,
        make_df(spark, "exchange_rates", make_daily_rates("AAA", [1, 2, 1, 3, 6])),
    )
    result_df = (
        daily_metrics(warehouse)
        .read()
        .select(F.day("rate_date"), "avg_cons_perc_change")
    )
    assert_rows_equal(result_df, [(1, None), (2, 0.0), (3, 0.0), (4, 50.0), (5, 50.0)])
    assert_rows_equal(
        read_daily_metrics(warehouse, january(5)).select("streak_count"), [(2,)]
    )


def assert_metrics_match_rates(rates_df, warehouse):
    expected_df = with_metrics(compute_totals(rates_df))
    assert_rows_equal(
        warehouse.metrics.read().select(expected_df.columns), collect_rows(expected_df)
    )


def test_refresh_totals_adds_newer_dates_without_reading_history(spark):
    rates_df = make_df(spark, "exchange_rates", EDGE_RATES)
    is_after_cutoff = col("rate_date") > january(2)
    history_df = rates_df.where(~is_after_cutoff)
    result_df = refresh_totals(
        compute_totals(history_df),
        rates_df.where(is_after_cutoff),
        month_end_totals(history_df),
        history_since=pytest.fail,
    )
    expected_df = compute_totals(rates_df).where("currency_symbol <> 'CCC'")
    assert_rows_equal(
        result_df.where("is_last").select(expected_df.columns),
        collect_rows(expected_df),
    )
