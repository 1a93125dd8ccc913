"""Daily OHLC (open, high, low, close) bars per currency, aggregated from the quote stream."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct

from ratetide.operators.quotes import filter_complete_quotes, is_complete, is_late
from ratetide.schemas import (
    DATE_COL,
    INCOMING_RATES_SCHEMA,
    RATE_COL,
    RATE_KEY,
    RATE_TYPE,
    SYMBOL_COL,
)
from ratetide.sources.inputs import stream_quotes
from ratetide.sources.table import Table
from ratetide.sources.warehouse import Warehouse
from ratetide.streaming.batches import (
    AVAILABLE_NOW,
    TriggerConfig,
    deduplicate_quotes,
    run_batches,
)

_STREAM_NAME = "daily_bars"


def daily_bars(warehouse: Warehouse) -> Table:
    """Return the bars table, which stores open and close times to handle out-of-order quotes."""
    quote_type = (
        f"struct<quoted_at timestamp_ntz, quote_id bigint, {RATE_COL} {RATE_TYPE}>"
    )
    schema = (
        f"{SYMBOL_COL} string, {DATE_COL} date, opening {quote_type}, closing {quote_type}, "
        f"low_rate {RATE_TYPE}, high_rate {RATE_TYPE}, quotes bigint"
    )
    return warehouse.table(_STREAM_NAME, schema, RATE_KEY, grows_along=DATE_COL)


def late_quotes(warehouse: Warehouse) -> Table:
    """Return the table of quotes that arrived too late to be included in a bar."""
    return warehouse.table(
        "late_quotes", INCOMING_RATES_SCHEMA, ["quote_id"], sparse=True
    )


def update_bars(warehouse: Warehouse, quotes: DataFrame, tag: str) -> None:
    """Merge a micro-batch into the daily bars, treating each quote as a single-quote bar."""
    new_quotes = deduplicate_quotes(
        warehouse, _STREAM_NAME, quotes.where(is_complete()), tag
    )
    late_quotes(warehouse).append(new_quotes.where(is_late()), tag)

    table = daily_bars(warehouse)
    quote_struct = struct("quoted_at", "quote_id", RATE_COL)
    quote_bars = filter_complete_quotes(new_quotes.where(~is_late())).select(
        *RATE_KEY,
        quote_struct.alias("opening"),
        quote_struct.alias("closing"),
        col(RATE_COL).alias("low_rate"),
        col(RATE_COL).alias("high_rate"),
        lit(1).alias("quotes"),
        lit(True).alias("is_touched"),
    )
    merged = (
        quote_bars.unionByName(table.near(quote_bars), allowMissingColumns=True)
        .groupBy(*RATE_KEY)
        .agg(
            F.min("opening").alias("opening"),
            F.max("closing").alias("closing"),
            F.min("low_rate").alias("low_rate"),
            F.max("high_rate").alias("high_rate"),
            F.sum("quotes").alias("quotes"),
            bool_or("is_touched").alias("is_touched"),
        )
    )
    table.upsert(merged.where("is_touched"), tag)


def stream_daily_bars(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Aggregate the quote stream into daily bars per currency, storing late quotes separately.

    A quote is late if it was received more than 48 hours after its event time. Lateness depends
    only on the quote itself, so the bars are independent of arrival order and batch boundaries.
    """
    warehouse = Warehouse.at(spark, root)
    stream_df = stream_quotes(spark, data_dir, pace.files_per_batch)
    run_batches(
        stream_df, warehouse, _STREAM_NAME, partial(update_bars, warehouse), pace
    )
    bars = daily_bars(warehouse).read()
    return bars.select(
        *RATE_KEY,
        col("opening")[RATE_COL].alias("open_rate"),
        col("closing")[RATE_COL].alias("close_rate"),
        "low_rate",
        "high_rate",
        "quotes",
    )
