"""Rising streak reports: row-level labels, per-streak details and statistics by length."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    lead,
    sequence,
    try_divide,
    when,
)

from ratetide import defaults
from ratetide.functions.numeric import MOMENTUM_PLACES, round_half_up
from ratetide.operators.long_streaks import long_series_streaks
from ratetide.operators.quotes import is_complete
from ratetide.operators.ranking import filter_top_ranked
from ratetide.operators.streaks import find_streaks, label_streaks
from ratetide.schemas import DATE_COL, NAME_COL, RATE_COL, SYMBOL_COL
from ratetide.sources.inputs import read_currency, read_quotes, read_rates


def label_streak_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each rate with its previous value, an increase flag and its streak group.

    Each non-increasing rate starts a new group, so a streak shares the group of its base day.
    """
    is_increase = col("in_streak").cast("int").alias("is_increase")
    labelled = label_streaks(read_rates(spark, data_dir))
    return labelled.select(
        SYMBOL_COL, DATE_COL, RATE_COL, "prev_rate", is_increase, "streak_group"
    )


def positive_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rising streak with its dates, rates, length and gain.

    A streak starts at the first increased rate. ``perc_change`` is null if that rate is 0.
    """
    return find_streaks(read_rates(spark, data_dir)).select(
        SYMBOL_COL,
        "start_date",
        "end_date",
        "streak_group",
        "streak_length",
        "start_rate",
        "end_rate",
        "perc_change",
    )


def longest_streaks(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """Return the longest rising streaks of all time, including ties, with their currency names."""
    streaks = find_streaks(read_rates(spark, data_dir))
    return (
        filter_top_ranked(streaks, desc("streak_length"), top, "length_rank")
        .join(read_currency(spark, data_dir), SYMBOL_COL, "left")
        .select(
            SYMBOL_COL,
            "start_date",
            "end_date",
            NAME_COL,
            "streak_length",
            "perc_change",
            "length_rank",
        )
    )


def open_streaks(
    spark: SparkSession, data_dir: str, report_date: date = defaults.REPORT_DATE
) -> DataFrame:
    """Return the rising streaks still open as of the report date, flagging those of record length.

    A currency's latest rate may be stale. ``longest_before`` is the length of its longest earlier
    streak; its first streak also sets a record.
    """
    streaks = find_streaks(
        read_rates(spark, data_dir).where(col(DATE_COL) <= report_date)
    )
    output_cols = {
        "start_date": "start_date",
        "last_date": "end_date",
        "streak_length": "streak_length",
        "perc_change": "perc_change",
    }
    is_open = col("is_open")
    longest_before = col("longest_before")
    is_record = longest_before.isNull() | (col("streak_length") > longest_before)
    return (
        streaks.groupBy(SYMBOL_COL)
        .agg(
            *(
                F.max(when(is_open, col(source))).alias(name)
                for name, source in output_cols.items()
            ),
            F.max(when(~is_open, col("streak_length"))).alias("longest_before"),
        )
        .where(col("streak_length").isNotNull())
        .withColumn("is_record", is_record)
    )


def streak_continuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of streaks reaching each length that continued for another day.

    Streaks that are ``still_open`` at a length have no outcome yet, so the share excludes them.
    """
    is_open = col("is_open")
    counts_by_length = (
        find_streaks(read_rates(spark, data_dir))
        .groupBy(col("streak_length").alias("length"))
        .agg(count_if(~is_open).alias("ended"), count_if(is_open).alias("still_open"))
    )
    # An unpartitioned window is safe: there are at most as many distinct lengths as calendar days.
    length_window = Window.orderBy(desc("length"))
    count_at_length = col("ended") + col("still_open")
    is_observed = col("streak_length") == col("length")
    counts = (
        counts_by_length.withColumns(
            {
                "reached": F.sum(count_at_length).over(length_window),
                "next_shorter": lead("length", 1, 1).over(length_window),
            }
        )
        .withColumn(
            "streak_length", explode(sequence(col("next_shorter") + 1, "length"))
        )
        .select(
            "streak_length",
            when(is_observed, col("ended")).otherwise(0).alias("ended"),
            when(is_observed, col("still_open")).otherwise(0).alias("still_open"),
            (col("reached") - when(is_observed, count_at_length).otherwise(0)).alias(
                "continued"
            ),
        )
    )
    share = try_divide("continued", col("continued") + col("ended"))
    return counts.withColumn("continuation_share", share)


def intraday_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quote-level streak metrics, splitting high-volume symbols across multiple tasks.

    Quotes are ordered by event time, and a streak can span midnight.
    Quotes are deduplicated, and incomplete ones are excluded.
    """
    order_cols = ["quoted_at", "quote_id"]
    quotes = (
        read_quotes(spark, data_dir)
        .where(is_complete())
        .select(SYMBOL_COL, *order_cols, RATE_COL)
    )
    return (
        long_series_streaks(quotes, SYMBOL_COL, order_cols, RATE_COL)
        .where(col("streak_count") > 0)
        .select(
            SYMBOL_COL,
            col("rows").alias("quotes"),
            "streak_count",
            "longest_streak",
            round_half_up(col("mean_length"), MOMENTUM_PLACES).alias(
                "avg_streak_length"
            ),
            round_half_up(col("mean_change"), MOMENTUM_PLACES).alias(
                "avg_streak_change"
            ),
        )
    )
