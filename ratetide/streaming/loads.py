"""Streaming ingestion of rate files and quotes into the warehouse tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit

from ratetide.plans.loading.steps import (
    LoadResult,
    OutOfOrderError,
    parse_and_validate_files,
    load_quotes,
    load_records,
    report_skipped_files,
)
from ratetide.sources.inputs import stream_deliveries, stream_quotes
from ratetide.sources.rate_files import RECORD_ORDER, RateFiles
from ratetide.sources.scratch import scratch_table
from ratetide.sources.table import Table
from ratetide.sources.warehouse import SourceKind, Warehouse
from ratetide.streaming.batches import AVAILABLE_NOW, TriggerConfig, run_batches

_LOG_COUNT_COLUMNS = (
    "malformed_lines",
    "records",
    "loadable_records",
    "inserted_rates",
    "inserted_currencies",
)


def ingest_log(warehouse: Warehouse) -> Table:
    """Return the audit table of record and insert counts for each delivered file."""
    count_fields = ", ".join(f"{name} bigint" for name in _LOG_COUNT_COLUMNS)
    schema = f"file_id bigint, is_rate_file boolean, {count_fields}"
    return warehouse.table("ingest_log", schema, ["file_id"], grows_along="file_id")


def _build_log_entries(
    files: RateFiles, records: DataFrame, load_result: LoadResult
) -> DataFrame:
    source_file_id = col("source_id").alias("file_id")
    is_inserted = lit(True)
    entries = [
        files.headers.select("file_id", "is_rate_file"),
        records.select(
            "file_id",
            col("malformed").alias("malformed_lines"),
            (~col("malformed")).alias("records"),
            col("reason").isNull().alias("loadable_records"),
        ),
        load_result.rates.select(source_file_id, is_inserted.alias("inserted_rates")),
        load_result.currencies.select(
            source_file_id, is_inserted.alias("inserted_currencies")
        ),
    ]
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            entries,
        )
        .groupBy("file_id")
        .agg(
            bool_or("is_rate_file").alias("is_rate_file"),
            *(count_if(name).alias(name) for name in _LOG_COUNT_COLUMNS),
        )
    )


def _validate_arrival_order(log_table: Table, deliveries: DataFrame) -> None:
    if log_table.is_new():
        return
    max_file_id = log_table.read().agg(F.max("file_id")).first()[0]
    earlier_ids = deliveries.select("file_id").where(col("file_id") < max_file_id)
    if out_of_order_file := log_table.absent(earlier_ids, keys=earlier_ids).first():
        raise OutOfOrderError(f"file {out_of_order_file.file_id}")


def ingest_files(warehouse: Warehouse, deliveries: DataFrame, tag: str) -> None:
    """Load a batch of files, then record them in the ingest log."""
    _validate_arrival_order(ingest_log(warehouse), deliveries)
    files = RateFiles.from_deliveries(deliveries)
    report_skipped_files(warehouse, files, tag)
    with scratch_table(parse_and_validate_files(files)) as records:
        load_result = load_records(
            warehouse, records, RECORD_ORDER, warehouse.file_quarantine, tag
        )
        entries = _build_log_entries(files, records, load_result)
        ingest_log(warehouse).insert_absent(entries, tag, keys=deliveries)


def stream_file_ingest(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest each incoming rate file exactly once and return the ingest log.

    A file redelivered under the same name is treated as new. Files that are not rate files are
    logged with zero counts.
    """
    warehouse = Warehouse.over(spark, data_dir, root)
    stream_df = stream_deliveries(spark, data_dir, pace.files_per_batch)
    run_batches(
        stream_df, warehouse, "file_ingest", partial(ingest_files, warehouse), pace
    )
    return ingest_log(warehouse).read()


def stream_load_rates(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Insert the first quote for each missing daily rate, however late; return the inserted rates.

    Existing rates are never updated. Incomplete or unknown-symbol quotes are quarantined.
    """
    warehouse = Warehouse.over(spark, data_dir, root)
    stream_df = stream_quotes(spark, data_dir, pace.files_per_batch)
    run_batches(
        stream_df, warehouse, "load_rates", partial(load_quotes, warehouse), pace
    )
    return SourceKind.QUOTE.shown_as("quote_id", warehouse.rates.read()).dropna(
        subset=["quote_id"]
    )
