"""Validation and daily aggregation of typed quotes. Rows with the same ``quote_id`` are duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct, timestamp_add, when

from ratetide.schemas import DATE_COL, RATE_COL, RATE_KEY, SYMBOL_COL
from ratetide.session import broadcast_if_small, materialize

LATE_AFTER_HOURS = 48


def is_complete() -> Column:
    return (
        col(SYMBOL_COL).isNotNull()
        & col("quoted_at").isNotNull()
        & col(RATE_COL).isNotNull()
    )


def is_late(threshold_hours: int = LATE_AFTER_HOURS) -> Column:
    """Return whether a quote was received more than ``threshold_hours`` after ``quoted_at``."""
    return col("received_at") > timestamp_add("HOUR", lit(threshold_hours), "quoted_at")


def filter_complete_quotes(quotes: DataFrame) -> DataFrame:
    """Keep quotes with a non-null symbol, timestamp and rate, and add ``rate_date``."""
    return quotes.where(is_complete()).withColumn(
        DATE_COL, col("quoted_at").cast("date")
    )


def get_first_quotes(quotes: DataFrame) -> DataFrame:
    """Return the first rate received per symbol and day, with its quote ID as ``source_id``."""
    return (
        filter_complete_quotes(quotes)
        .groupBy(*RATE_KEY)
        .agg(
            min_by(RATE_COL, "quote_id").alias(RATE_COL),
            F.min("quote_id").alias("source_id"),
        )
    )


def get_latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return the latest quoted rate per symbol and day, breaking ties by latest arrival."""
    latest = F.max(struct("quoted_at", "quote_id", RATE_COL)).alias("latest")
    return (
        filter_complete_quotes(quotes)
        .groupBy(*RATE_KEY)
        .agg(latest)
        .select(
            *RATE_KEY, f"latest.{RATE_COL}", col("latest.quote_id").alias("source_id")
        )
    )


def with_orphan_flag(quotes: DataFrame, currency: DataFrame) -> DataFrame:
    """Add ``is_orphan``: whether a quote has a symbol that is not in ``currency``.

    The dimension table grows with the data, but the set of unknown symbols is usually small. If so,
    it is broadcast to avoid shuffling the quotes. Otherwise the join shuffles, and adaptive query
    execution splits skewed partitions, provided that the next step does not group by symbol.
    """
    quoted_symbols = quotes.select(SYMBOL_COL).dropna().distinct()
    unknown_symbols = materialize(
        quoted_symbols.join(currency, SYMBOL_COL, "left_anti").toDF("unknown")
    )
    return quotes.join(
        broadcast_if_small(unknown_symbols), col(SYMBOL_COL) == col("unknown"), "left"
    ).select(*quotes.columns, col("unknown").isNotNull().alias("is_orphan"))


def get_rejected_quotes(quotes: DataFrame, currency: DataFrame) -> DataFrame:
    """Return deduplicated incomplete or orphan quotes with their rejection ``reason``."""
    reason = when(~is_complete(), "incomplete").when(col("is_orphan"), "unknown_symbol")
    return (
        with_orphan_flag(quotes, currency)
        .select(*quotes.columns, reason.alias("reason"))
        .where(col("reason").isNotNull())
        .dropDuplicates(["quote_id"])
    )
