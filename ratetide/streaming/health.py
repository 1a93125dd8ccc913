"""Hourly counts of duplicates, nulls, unknown symbols and delays in the quote stream."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, zeroifnull

from ratetide.functions.calendar import hour_start
from ratetide.operators.quotes import is_complete, is_late, with_orphan_flag
from ratetide.sources.inputs import stream_quotes
from ratetide.sources.table import Table
from ratetide.sources.warehouse import Warehouse
from ratetide.streaming.batches import (
    AVAILABLE_NOW,
    TriggerConfig,
    deduplicate_quotes,
    run_batches,
)

_STREAM_NAME = "feed_health"
_HOUR_COL = "hour_start"
_COUNT_COLUMNS = ("quotes", "copies", "incomplete", "unknown_symbol", "late", "early")


def feed_health(warehouse: Warehouse) -> Table:
    """Return the table of feed health counts, keyed by the clock hour of receipt."""
    schema = ", ".join(
        [f"{_HOUR_COL} timestamp_ntz", *(f"{name} bigint" for name in _COUNT_COLUMNS)]
    )
    return warehouse.table(_STREAM_NAME, schema, [_HOUR_COL], grows_along=_HOUR_COL)


def update_health(warehouse: Warehouse, quotes: DataFrame, tag: str) -> None:
    """Aggregate a batch of quotes by hour and upsert the updated totals."""
    hour = hour_start(col("received_at")).alias(_HOUR_COL)
    new_quotes = deduplicate_quotes(warehouse, _STREAM_NAME, quotes, tag)
    new_quote_counts = (
        with_orphan_flag(new_quotes, warehouse.currency.read())
        .groupBy(hour)
        .agg(
            count("*").alias("quotes"),
            # Every row is counted as a duplicate below, so subtract first occurrences here.
            (-count("*")).alias("copies"),
            count_if(~is_complete()).alias("incomplete"),
            count_if("is_orphan").alias("unknown_symbol"),
            count_if(is_late()).alias("late"),
            count_if(col("received_at") < col("quoted_at")).alias("early"),
        )
    )
    row_counts = quotes.groupBy(hour).agg(count("*").alias("copies"))
    health_table = feed_health(warehouse)
    updated_counts = (
        new_quote_counts.unionByName(row_counts, allowMissingColumns=True)
        .unionByName(health_table.near(row_counts))
        .groupBy(_HOUR_COL)
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS))
    )
    health_table.upsert(updated_counts, tag)


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track hourly counts of duplicates, nulls, unknown symbols and delays in the quote stream.

    Counts are grouped by hour of receipt. A quote is ``late`` if received more than 48 hours after
    ``quoted_at`` and ``early`` if received before it. All counts but ``copies`` exclude duplicates.
    """
    warehouse = Warehouse.over(spark, data_dir, root)
    stream_df = stream_quotes(spark, data_dir, pace.files_per_batch)
    run_batches(
        stream_df, warehouse, _STREAM_NAME, partial(update_health, warehouse), pace
    )
    return feed_health(warehouse).read()
