"""Data quality checks for issues in the stored rate series that distort streaks and returns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    row_number,
    when,
)

from ratetide import defaults
from ratetide.functions.calendar import weekdays_between
from ratetide.operators.series import RATES, with_previous
from ratetide.schemas import DATE_COL, RATE_COL, SYMBOL_COL
from ratetide.sources.inputs import read_currency, read_rates


def currency_coverage(
    spark: SparkSession, data_dir: str, report_date: date = defaults.REPORT_DATE
) -> DataFrame:
    """Return history coverage and staleness per currency, including currencies with no rates.

    ``latest_rate`` and ``days_stale`` exclude ``future_rows`` (rows dated after the report date).
    """
    non_future_date = when(col(DATE_COL) <= report_date, col(DATE_COL))
    rate_stats_df = (
        read_rates(spark, data_dir)
        .groupBy(SYMBOL_COL)
        .agg(
            count("*").alias("rate_rows"),
            count_if(col(DATE_COL) > report_date).alias("future_rows"),
            F.min(DATE_COL).alias("first_date"),
            F.max(DATE_COL).alias("last_date"),
            max_by(RATE_COL, non_future_date).alias("latest_rate"),
            datediff(lit(report_date), F.max(non_future_date))
            .cast("bigint")
            .alias("days_stale"),
        )
    )
    coverage_df = read_currency(spark, data_dir).join(rate_stats_df, SYMBOL_COL, "left")
    return coverage_df.fillna({"rate_rows": 0, "future_rows": 0})


def rate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of at least one weekday, which streak and return calculations silently ignore.

    Holidays count as weekdays. ``counts_as_rise`` flags gaps treated as a single-day increase.
    """
    before_date = col("prev_date")
    after_date = col(DATE_COL)
    return (
        with_previous(read_rates(spark, data_dir))
        .select(
            SYMBOL_COL,
            before_date.alias("before_date"),
            after_date.alias("after_date"),
            (datediff(after_date, before_date) - 1)
            .cast("bigint")
            .alias("missing_days"),
            weekdays_between(before_date, after_date).alias("missing_weekdays"),
            (col(RATE_COL) > col("prev_rate")).alias("counts_as_rise"),
        )
        .where((col("missing_days") > 0) & (col("missing_weekdays") > 0))
    )


def frozen_rates(spark: SparkSession, data_dir: str, min_rows: int = 5) -> DataFrame:
    """Find runs of at least ``min_rows`` unchanged rates, caused by currency pegs or stale feeds.

    ``is_open`` flags ongoing runs. Flat days end streaks and lower the trend strength, so these
    runs distort both analyses.
    """
    rate = col(RATE_COL)
    changed = col("changed")
    position = col("position")
    run_start_date = when(changed | col("prev_date").isNull(), col(DATE_COL))
    run_start_position = F.max(when(changed, position)).over(RATES.so_far)
    # Summarize each run from its last row. Most runs have a single row, so grouping by run would
    # hold nearly all of a task's rows in the aggregation hash table.
    return (
        with_previous(read_rates(spark, data_dir))
        .withColumns(
            {
                "position": row_number().over(RATES.in_order),
                "is_last": lead(rate).over(RATES.in_order).isNull(),
            }
        )
        .withColumn("changed", ~rate.eqNullSafe(col("prev_rate")) | (position == 1))
        .select(
            SYMBOL_COL,
            F.max(run_start_date).over(RATES.so_far).alias("start_date"),
            col(DATE_COL).alias("end_date"),
            (position - run_start_position + 1).cast("bigint").alias("row_count"),
            RATE_COL,
            col("is_last").alias("is_open"),
            lead(changed, default=True).over(RATES.in_order).alias("ends_run"),
        )
        .where(col("ends_run") & (col("row_count") >= min_rows))
        .drop("ends_run")
    )


def rate_spikes(spark: SparkSession, data_dir: str, factor: int = 3) -> DataFrame:
    """Find single-day outliers in the stored rates, such as sign or decimal point errors.

    A spike is more than ``factor`` times above or below both adjacent rates, which must be
    positive. It distorts two daily returns until a correction replaces it.
    """
    rate = col(RATE_COL)
    min_adjacent = least("prev_rate", "next_rate")
    max_adjacent = greatest("prev_rate", "next_rate")
    spike_kind = (
        when(rate < 0, "negative")
        .when(rate == 0, "zero")
        .when(rate * factor < min_adjacent, "too_low")
        .when(rate > max_adjacent * factor, "too_high")
    )
    return (
        with_previous(read_rates(spark, data_dir))
        .withColumn("next_rate", lead(rate).over(RATES.in_order))
        .where((col("prev_rate") > 0) & (col("next_rate") > 0))
        .select(
            SYMBOL_COL,
            DATE_COL,
            RATE_COL,
            "prev_rate",
            "next_rate",
            spike_kind.alias("kind"),
        )
        .where(col("kind").isNotNull())
    )


def zero_divisor_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that would divide by zero in strict mode: those after a 0 or starting a streak at 0."""
    rate = col(RATE_COL)
    prev_rate = col("prev_rate")
    prev_increased = coalesce(prev_rate > lag(rate, 2).over(RATES.in_order), lit(False))
    starts_streak_at_zero = (rate == 0) & (rate > prev_rate) & ~prev_increased
    rates_df = read_rates(spark, data_dir)
    # Few symbols ever have a zero rate, so filter to those first to avoid sorting the rest.
    candidates_df = rates_df.join(
        rates_df.where(rate == 0).select(SYMBOL_COL).distinct(), SYMBOL_COL, "left_semi"
    )
    return (
        with_previous(candidates_df)
        .withColumn(
            "problem",
            when(prev_rate == 0, "return").when(starts_streak_at_zero, "streak"),
        )
        .where(col("problem").isNotNull())
        .drop("prev_date")
    )
