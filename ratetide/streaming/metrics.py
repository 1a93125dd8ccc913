"""Streaming updates of momentum metrics, behavior clusters and the daily report.

Each batch inserts new daily rates and refreshes their symbols' metrics. A newer date updates the
saved totals incrementally; a late-arriving date replays its symbol from the preceding month-end.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratetide.plans.loading.steps import load_quotes
from ratetide.plans.momentum.updates import refresh_metrics
from ratetide.plans.reporting.daily import incremental_report
from ratetide.schemas import (
    CLUSTER_COLUMNS,
    MEAN_CHANGE_COL,
    MEAN_LENGTH_COL,
    SYMBOL_COL,
    TREND_COL,
    VOLATILITY_COL,
)
from ratetide.sources.exports import export_report, read_export
from ratetide.sources.inputs import stream_quotes
from ratetide.sources.warehouse import Warehouse
from ratetide.streaming.batches import AVAILABLE_NOW, TriggerConfig, run_batches


def _run_refresh_stream(
    warehouse: Warehouse,
    data_dir: str,
    stream_name: str,
    refresh: Callable[[Warehouse], None],
    pace: TriggerConfig,
) -> None:
    """Load each quote batch and call ``refresh``; if no batch runs, refresh from stored data."""
    refreshed = False

    def process_batch(quotes: DataFrame, tag: str) -> None:
        nonlocal refreshed
        load_quotes(warehouse, quotes, tag)
        refresh(warehouse)
        refreshed = True

    stream_df = stream_quotes(warehouse.spark, data_dir, pace.files_per_batch)
    run_batches(stream_df, warehouse, stream_name, process_batch, pace)
    if not refreshed:
        refresh(warehouse)


def stream_momentum(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update each currency's streak metrics as new and late rates arrive."""
    warehouse = Warehouse.over(spark, data_dir, root)
    _run_refresh_stream(warehouse, data_dir, "momentum", refresh_metrics, pace)
    with_streaks = warehouse.metrics.read().where(col("streak_count") > 0)
    return with_streaks.select(
        SYMBOL_COL, "last_date", "streak_count", MEAN_LENGTH_COL, MEAN_CHANGE_COL
    )


def stream_behavior_clusters(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update each currency's volatility, trend strength and cluster as rates arrive."""
    warehouse = Warehouse.over(spark, data_dir, root)
    _run_refresh_stream(warehouse, data_dir, "behavior_clusters", refresh_metrics, pace)
    with_returns = warehouse.metrics.read().where(col("return_count") > 0)
    return with_returns.select(
        SYMBOL_COL, "return_count", VOLATILITY_COL, TREND_COL, *CLUSTER_COLUMNS
    )


def refresh_report(warehouse: Warehouse) -> None:
    """Build the report for the latest stored date from saved metrics and overwrite the export."""
    export_report(incremental_report(warehouse), warehouse.report_folder)


def stream_daily_report(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Refresh the exported report as rates arrive and return the latest export.

    The report date is the latest stored date. The file is replaced atomically.
    """
    warehouse = Warehouse.over(spark, data_dir, root)
    _run_refresh_stream(warehouse, data_dir, "daily_report", refresh_report, pace)
    return read_export(spark, warehouse.report_folder).drop("line_no")
