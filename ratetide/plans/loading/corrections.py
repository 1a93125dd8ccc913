"""Explicit updates to stored rows, which regular insert-only loads never modify."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, min_by, when

from ratetide.functions.fields import is_missing
from ratetide.operators.quotes import get_latest_quotes
from ratetide.plans.loading.steps import quarantine_invalid_quotes
from ratetide.schemas import MAX_NAME_LENGTH, NAME_COL, RATE_COL, RATE_KEY, SYMBOL_COL
from ratetide.session import materialize
from ratetide.sources.inputs import read_feed, read_quotes
from ratetide.sources.warehouse import SourceKind, Warehouse


def merge_quotes(warehouse: Warehouse, quotes: DataFrame) -> DataFrame:
    """Upsert the latest quote per known symbol and date in a single commit.

    Only new and changed rates are written. They are returned with the ``old_rate`` they replace.
    """
    quarantine_invalid_quotes(warehouse, quotes)
    currency = warehouse.currency.read()
    latest_quotes = materialize(
        get_latest_quotes(quotes).join(currency, SYMBOL_COL, "left_semi")
    )
    stored = warehouse.rates.near(latest_quotes).select(
        *RATE_KEY, col(RATE_COL).alias("old_rate")
    )
    changes = materialize(
        latest_quotes.join(stored, RATE_KEY, "left").where(
            ~col(RATE_COL).eqNullSafe(col("old_rate"))
        )
    )
    warehouse.rates.upsert(SourceKind.CORRECTING_QUOTE.stamp(changes))
    return changes


def upsert_rate_corrections(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply corrections by upserting quotes into the rates table, and return the merged table.

    The latest quote of each day is used. ``merge_action`` is ``inserted``, ``updated`` or ``kept``,
    and ``old_rate`` is the previously stored value. Invalid quotes are quarantined.
    """
    warehouse = Warehouse.over(spark, data_dir, root)
    changes = merge_quotes(warehouse, read_quotes(spark, data_dir))
    action = when(col("old_rate").isNull(), "inserted").otherwise("updated")
    merge_actions = changes.select(*RATE_KEY, "old_rate", action.alias("action"))
    is_unchanged = col("action").isNull()
    return (
        warehouse.rates.read()
        .join(merge_actions, RATE_KEY, "left")
        .select(
            *RATE_KEY,
            RATE_COL,
            when(is_unchanged, col(RATE_COL))
            .otherwise(col("old_rate"))
            .alias("old_rate"),
            coalesce("action", lit("kept")).alias("merge_action"),
        )
    )


def fill_currency_names(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill null currency names with the first valid name in the feed, and return the table.

    Regular loads never update a symbol whose first record had no name. ``source_row_id`` identifies
    the record that supplied the name. Existing names are never overwritten.
    """
    currency = Warehouse.over(spark, data_dir, root).currency
    name = col(NAME_COL)
    first_names = (
        read_feed(spark, data_dir)
        .where(~is_missing(name) & (length(name) <= MAX_NAME_LENGTH))
        .groupBy(col("currency").alias(SYMBOL_COL), NAME_COL)
        .agg(F.min("row_id").alias("row_id"))
        .join(currency.read().where(name.isNull()), SYMBOL_COL, "left_semi")
        .groupBy(SYMBOL_COL)
        .agg(
            min_by(NAME_COL, "row_id").alias(NAME_COL),
            F.min("row_id").alias("source_id"),
        )
    )
    currency.upsert(SourceKind.NAMING_RECORD.stamp(first_names))
    return SourceKind.NAMING_RECORD.shown_as("source_row_id", currency.read())
