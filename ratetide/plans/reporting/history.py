"""Point-in-time metrics, ranks and reports, persisted to avoid recomputing past dates."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_sub, lit, when, year

from ratetide import defaults
from ratetide.functions.calendar import date_range
from ratetide.operators import totals
from ratetide.operators.ranking import with_ranks
from ratetide.operators.report import (
    REPORT_SIZE,
    daily_standings,
    leaders,
    report_from_standings,
)
from ratetide.plans.momentum.updates import refresh_metrics
from ratetide.schemas import (
    DATE_COL,
    EXCHANGE_RATES_SCHEMA,
    MEAN_CHANGE_COL,
    PRIOR_RANK_COL,
    RANK_COL,
    RATE_COL,
    RATE_KEY,
    REPORT_DATE_COL,
    SYMBOL_COL,
)
from ratetide.session import broadcast_if_small, materialize
from ratetide.sources.exports import export_dated_reports, read_dated_exports
from ratetide.sources.inputs import read_rates
from ratetide.sources.snapshots import SnapshotTable
from ratetide.sources.table import Partitioning, Table
from ratetide.sources.warehouse import Warehouse


def daily_metrics(warehouse: Warehouse) -> Table:
    """Return the table of cumulative metrics, with one row per symbol and rate date.

    Partitioned by year and sorted by date, so a single-date read skips nearly all of the data.
    """
    metrics_ddl = ", ".join(f"{name} double" for name in totals.METRICS)
    schema = f"{EXCHANGE_RATES_SCHEMA}, {metrics_ddl}, streak_count bigint"
    year_partitioning = Partitioning("rate_year", year)
    return warehouse.table(
        "daily_metrics",
        schema,
        RATE_KEY,
        grows_along=DATE_COL,
        partitioning=year_partitioning,
    )


def _get_latest_totals_table(warehouse: Warehouse) -> Table:
    """Return the incremental state table: each symbol's totals on its latest ``daily_metrics`` date."""
    schema = f"{EXCHANGE_RATES_SCHEMA}, {totals.STATE_SCHEMA}"
    return warehouse.table("daily_metrics_totals", schema, [SYMBOL_COL])


def read_daily_metrics(warehouse: Warehouse, day: date) -> DataFrame:
    """Read the stored metrics for one date, scanning only that year's partition."""
    return daily_metrics(warehouse).read([day.year]).where(col(DATE_COL) == day)


def _find_unprocessed_rates(state_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Find rates newer than the totals in ``state_df``, in a single scan of ``rates_df``.

    A symbol with late-arriving rates also gets a marker row with a null date.
    """
    is_new = coalesce(col(DATE_COL) > col("last_date"), lit(True))
    watermarks_df = broadcast_if_small(
        state_df.select(SYMBOL_COL, "last_date", "observations")
    )
    return (
        rates_df.join(watermarks_df, SYMBOL_COL, "left")
        .groupBy(
            SYMBOL_COL,
            *(when(is_new, col(name)).alias(name) for name in (DATE_COL, RATE_COL)),
        )
        .agg((count("*") == F.max("observations")).alias("is_counted"))
        .where(col(DATE_COL).isNotNull() | ~col("is_counted"))
    )


def _extend_running_totals(
    state_df: DataFrame, new_rates_df: DataFrame, rates_df: DataFrame
) -> DataFrame:
    """Compute running totals for ``new_rates_df``, resuming from ``state_df``.

    Only symbols with late-arriving rates are recomputed from the full history in ``rates_df``.
    """
    joined_df = materialize(
        new_rates_df.select(*RATE_KEY, RATE_COL).join(state_df, SYMBOL_COL, "left")
    )
    is_late = col(DATE_COL).isNull() | (col(DATE_COL) <= col("last_date"))
    input_df = joined_df.select(*RATE_KEY, RATE_COL)
    late_symbols_df = joined_df.where(is_late).select(SYMBOL_COL).distinct()
    if not late_symbols_df.isEmpty():
        late_symbols_df = broadcast_if_small(late_symbols_df)
        input_df = input_df.join(late_symbols_df, SYMBOL_COL, "anti").unionByName(
            rates_df.join(late_symbols_df, SYMBOL_COL, "semi")
        )
        state_df = state_df.join(late_symbols_df, SYMBOL_COL, "anti")
    return totals.running_totals(input_df, state_df)


def extend_daily_metrics(
    warehouse: Warehouse,
    rates_df: DataFrame,
    new_rates_df: DataFrame | None = None,
    tag: str = "",
) -> DataFrame:
    """Insert and return the rows missing from the metrics table. Existing rows are never updated.

    Given ``new_rates_df``, the rates added since the last call, this mostly reads just those and
    the saved totals. Otherwise it scans ``rates_df`` once to find them.
    """
    metrics_table = daily_metrics(warehouse)
    state_table = _get_latest_totals_table(warehouse)
    if state_table.is_new():
        totals_df = totals.running_totals(rates_df)
    else:
        state_df = materialize(
            state_table.read().withColumnsRenamed(
                {DATE_COL: "last_date", RATE_COL: "last_rate"}
            )
        )
        totals_df = _extend_running_totals(
            state_df,
            (
                _find_unprocessed_rates(state_df, rates_df)
                if new_rates_df is None
                else new_rates_df
            ),
            rates_df,
        )
    totals_df = materialize(totals_df)
    metric_cols = {name: totals.compute_metric(name) for name in totals.METRICS}
    inserted_df = metrics_table.insert_absent(
        totals_df.withColumns(metric_cols), keys=totals_df
    )
    state_table.upsert(totals_df.where("is_last"), tag)
    return inserted_df


def daily_metrics_table(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Persist and return each currency's unrounded metrics as of each of its rate dates.

    Later runs with the same ``root`` insert only the missing dates, resuming from each currency's
    saved totals. If ``data_dir`` is the warehouse itself, only its new rates are read.
    """
    warehouse = Warehouse.at(spark, root)
    new_rates_df = None
    tag = ""
    if warehouse.root == data_dir.rstrip("/"):
        tag = f"rates.{warehouse.rates.version()}"
        if (
            processed_version := _get_latest_totals_table(warehouse)
            .last_tag()
            .removeprefix("rates.")
        ):
            new_rates_df = warehouse.rates.read_since(int(processed_version))
    extend_daily_metrics(warehouse, read_rates(spark, data_dir), new_rates_df, tag)
    return (
        daily_metrics(warehouse)
        .read()
        .select(*RATE_KEY, "streak_count", *totals.METRICS)
    )


def rank_snapshots(warehouse: Warehouse) -> SnapshotTable:
    """Return the snapshot table that stores the full ranking for each report date."""
    schema = f"{REPORT_DATE_COL} date, {SYMBOL_COL} string, {MEAN_CHANGE_COL} double, {RANK_COL} bigint"
    path = f"{warehouse.root}/tables/rank_snapshots"
    return SnapshotTable(warehouse.spark, path, schema, REPORT_DATE_COL)


def write_rank_snapshots(
    warehouse: Warehouse, standings_df: DataFrame, first_day: date, last_day: date
) -> None:
    mean_changes_df = standings_df.select(
        REPORT_DATE_COL, SYMBOL_COL, MEAN_CHANGE_COL
    ).dropna(subset=[MEAN_CHANGE_COL])
    ranked_df = with_ranks(
        materialize(mean_changes_df), MEAN_CHANGE_COL, by=[REPORT_DATE_COL]
    )
    rank_snapshots(warehouse).replace(ranked_df, first_day, last_day)


def daily_rank_snapshots(
    spark: SparkSession,
    data_dir: str,
    first_day: date = defaults.MONTH_START,
    last_day: date = defaults.REPORT_DATE,
    root: str | None = None,
) -> DataFrame:
    """Write the full ranking for each date in a range, overwriting only those dates.

    Each ranking uses all rates up to its date, so a currency is ranked even on days it has no rate.
    """
    warehouse = Warehouse.at(spark, root)
    standings_df = daily_standings(read_rates(spark, data_dir), first_day, last_day)
    write_rank_snapshots(warehouse, standings_df, first_day, last_day)
    return rank_snapshots(warehouse).read(first_day, last_day)


def _read_standings_as_of(warehouse: Warehouse, as_of_date: date) -> DataFrame:
    """Compute each symbol's mean streak gain from prior month-end totals and month-to-date rates."""
    month_start = as_of_date.replace(day=1)
    prior_totals_df = totals.get_latest_totals(
        warehouse.month_totals.read().where(col(totals.MONTH) < month_start)
    )
    return (
        totals.compute_contributions(
            warehouse.rates_between(month_start, as_of_date), prior_totals_df
        )
        .groupBy(SYMBOL_COL)
        .agg(totals.mean_change_where(lit(True)).alias(MEAN_CHANGE_COL))
        .withColumn(REPORT_DATE_COL, lit(as_of_date))
    )


def report_from_snapshots(
    spark: SparkSession,
    data_dir: str,
    report_date: date = defaults.REPORT_DATE,
    top: int = REPORT_SIZE,
    root: str | None = None,
) -> DataFrame:
    """Build the daily report, reading prior-day ranks from a snapshot instead of recomputing them.

    Current ranks come from the saved metrics, which include rates after ``report_date``. The
    prior-day snapshot is written if missing. Only the first run reads the full history.
    """
    warehouse = Warehouse.over(spark, data_dir, root)
    prior_day = report_date - timedelta(days=1)
    refresh_metrics(warehouse)
    snapshot_table = rank_snapshots(warehouse)
    if not snapshot_table.has(prior_day):
        write_rank_snapshots(
            warehouse, _read_standings_as_of(warehouse, prior_day), prior_day, prior_day
        )
    prior_ranks_df = snapshot_table.read(prior_day, prior_day).select(
        SYMBOL_COL, col(RANK_COL).alias(PRIOR_RANK_COL)
    )
    return (
        leaders(
            warehouse.metrics.read().withColumn(REPORT_DATE_COL, lit(report_date)), top
        )
        .join(prior_ranks_df, SYMBOL_COL, "left")
        .select(REPORT_DATE_COL, SYMBOL_COL, MEAN_CHANGE_COL, RANK_COL, PRIOR_RANK_COL)
    )


def report_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: date = defaults.MONTH_START,
    last_day: date = defaults.REPORT_DATE,
    root: str | None = None,
) -> DataFrame:
    """Backfill point-in-time reports for a date range and return the exported rows.

    Each report excludes later rates and is written to ``exports/reports_by_date/<date>.csv``.
    """
    export_dir = Warehouse.at(spark, root).dated_reports_folder
    standings_df = daily_standings(read_rates(spark, data_dir), first_day, last_day)
    report_dates = date_range(first_day, last_day)
    export_dated_reports(report_from_standings(standings_df), export_dir, report_dates)
    return read_dated_exports(spark, export_dir, report_dates)


def top_ten_tenure(
    spark: SparkSession,
    data_dir: str,
    first_day: date = defaults.QUARTER_START,
    last_day: date = defaults.REPORT_DATE,
    top: int = REPORT_SIZE,
) -> DataFrame:
    """Return each run of consecutive days that a currency ranked in the top N within a date range."""
    top_ranked_df = leaders(
        daily_standings(read_rates(spark, data_dir), first_day, last_day), top
    )
    # Gaps and islands: date minus row number is constant within a run of consecutive days.
    row_number = F.row_number().over(
        Window.partitionBy(SYMBOL_COL).orderBy(REPORT_DATE_COL)
    )
    return (
        top_ranked_df.withColumn("stay", date_sub(REPORT_DATE_COL, row_number))
        .groupBy(SYMBOL_COL, "stay")
        .agg(
            F.min(REPORT_DATE_COL).alias("entered_on"),
            F.max(REPORT_DATE_COL).alias("last_on"),
            count("*").alias("days_in_top"),
            F.min(RANK_COL).alias("best_rank"),
        )
        .drop("stay")
    )
