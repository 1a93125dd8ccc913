"""Micro-batch stream processing that can resume from any point without duplicate writes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright

from ratetide.session import materialize
from ratetide.sources.table import Partitioning
from ratetide.sources.warehouse import Warehouse


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size for a streaming query.

    If ``every`` is set (e.g. ``"1 minute"``), the query runs until stopped. Otherwise it processes
    the available data and returns. ``files_per_batch`` splits a backlog into several batches,
    oldest file first. Streams whose results depend on arrival order raise an error if a batch
    contains out-of-order data.
    """

    every: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = TriggerConfig()

_ID_RANGE_PARTITIONING = Partitioning(
    "id_range", lambda quote_id: shiftright(quote_id, 28)
)


def run_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    process_batch: Callable[[DataFrame, str], object],
    trigger_config: TriggerConfig,
) -> None:
    """Call ``process_batch(batch_df, tag)`` per micro-batch, resuming from the stream's checkpoint.

    An interrupted batch is replayed with the same rows and tag, so writes that use the tag as an
    idempotency key are applied exactly once.
    """

    def process_with_tag(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with a new checkpoint, so include the query ID to keep tags unique.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, f"{stream_name}.{query_id}.{batch_id}")

    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(process_with_tag)
        .option("checkpointLocation", f"{warehouse.root}/streams/{stream_name}")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def deduplicate_quotes(
    warehouse: Warehouse, stream_name: str, quotes: DataFrame, tag: str
) -> DataFrame:
    """Deduplicate quotes within the batch and against the stream's earlier batches.

    The state table stores only quote IDs, partitioned by ID range, so a duplicate of an old quote
    only requires scanning its own partition.
    """
    table_options = {"grows_along": "quote_id", "partitioning": _ID_RANGE_PARTITIONING}
    seen_ids_table = warehouse.table(
        f"{stream_name}_seen_quotes", "quote_id bigint", ["quote_id"], **table_options
    )
    new_ids = seen_ids_table.insert_absent(
        quotes.select("quote_id").distinct(), tag, keys=quotes
    )
    return materialize(quotes.distinct().join(new_ids, "quote_id", "left_semi"))
