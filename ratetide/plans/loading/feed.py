"""Batch jobs that load raw text records from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ratetide.operators.records import (
    CURRENCY_FAULTS,
    checked,
    currency_problem,
    unloadable,
)
from ratetide.plans.loading.steps import FEED_ORDER, commit_currencies, load_feed
from ratetide.schemas import NAME_COL, RATE_COL, SYMBOL_COL
from ratetide.sources.inputs import read_feed
from ratetide.sources.warehouse import SourceKind, Warehouse


def load_currency(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Insert new symbols, each with its first name, into the currency dimension and return it.

    A symbol is inserted even if its record has no valid rate or date. Records without a symbol are
    dropped, and those whose symbol or name is too long are quarantined. ``source_row_id``
    identifies the source record of each inserted row.
    """
    warehouse = Warehouse.over(spark, data_dir, root)
    feed = read_feed(spark, data_dir)
    invalid_records = unloadable(feed.withColumn("reason", currency_problem()))
    warehouse.feed_quarantine.insert_absent(
        invalid_records.where(col("reason").isin(*CURRENCY_FAULTS))
    )
    commit_currencies(warehouse, feed, FEED_ORDER)
    return SourceKind.RECORD.shown_as("source_row_id", warehouse.currency.read())


def load_exchange_rates(
    spark: SparkSession, data_dir: str, root: str | None = None, strict: bool = False
) -> DataFrame:
    """Insert the first rate for each new (symbol, date) key, and return the rates table.

    New symbols are committed first to preserve referential integrity. Invalid records are
    quarantined; if ``strict``, a rejected record also fails the load. ``source_row_id`` identifies
    the source record of each inserted row.
    """
    warehouse = Warehouse.over(spark, data_dir, root)
    load_feed(warehouse, read_feed(spark, data_dir), strict)
    return SourceKind.RECORD.shown_as("source_row_id", warehouse.rates.read())


def quarantine_feed_rows(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine every unloadable record with its reason, so it can be fixed and resubmitted.

    Records missing a symbol or rate are marked ``dropped``; those with an invalid field are marked
    ``rejected``. Raw field values are preserved.
    """
    quarantine = Warehouse.at(spark, root).feed_quarantine
    quarantine.insert_absent(unloadable(checked(read_feed(spark, data_dir))))
    return quarantine.read()


def resume_stopped_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Simulate a failure between a load's two commits, then restart the load and rerun it.

    Returns the final count and sum of stored rates per currency, which match those of a single
    uninterrupted load.
    """
    warehouse = Warehouse.over(spark, data_dir, root)
    feed = read_feed(spark, data_dir)
    commit_currencies(warehouse, feed, FEED_ORDER)
    # A restart is a regular load: it skips the committed currencies and continues with the rates.
    load_feed(warehouse, feed)
    load_feed(warehouse, feed)

    rate_totals = (
        warehouse.rates.read()
        .groupBy(SYMBOL_COL)
        .agg(
            count("*").alias("rate_rows"),
            count(SourceKind.RECORD.ids()).alias("added_rows"),
            F.sum(col(RATE_COL).cast("decimal(28,6)")).alias("rate_sum"),
        )
    )
    return (
        warehouse.currency.read()
        .select(SYMBOL_COL, NAME_COL)
        .join(rate_totals, SYMBOL_COL, "left")
        .fillna({"rate_rows": 0, "added_rows": 0})
    )
