"""Readers for the input tables, each a ``<name>.parquet`` file or directory in the data directory.

The data directory may also be a warehouse root, in which case currencies and rates are read from
its current tables. Every reader uses an explicit schema to avoid opening files for inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratetide import schemas
from ratetide.sources.files import HadoopFileSystem
from ratetide.sources.table import Table
from ratetide.sources.warehouse import SOURCE_COLUMNS, Warehouse

_SCHEMAS = {
    "currency": schemas.CURRENCY_SCHEMA,
    "exchange_rates": schemas.EXCHANGE_RATES_SCHEMA,
    "rate_feed": schemas.RATE_FEED_SCHEMA,
    "raw_files": schemas.RAW_FILES_SCHEMA,
    "incoming_rates": schemas.INCOMING_RATES_SCHEMA,
}


def _read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def _read_stored(table: Table, data_dir: str) -> DataFrame:
    if table.is_new():
        return _read_input(table.spark, data_dir, table.name)
    return table.read().drop(*SOURCE_COLUMNS)


def read_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the currency dimension, with one row per symbol."""
    return _read_stored(Warehouse(spark, data_dir).currency, data_dir)


def read_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily exchange rates, with one row per symbol and date."""
    return _read_stored(Warehouse(spark, data_dir).rates, data_dir)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read feed records with raw string fields; ``row_id`` gives the arrival order."""
    return _read_input(spark, data_dir, "rate_feed")


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read delivered files with their full content; ``file_id`` gives the arrival order."""
    return _read_input(spark, data_dir, "raw_files")


def read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed quotes; ``quote_id`` gives the order of first arrival."""
    return _read_input(spark, data_dir, "incoming_rates")


def _stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None
) -> DataFrame:
    if not HadoopFileSystem(spark, data_dir).exists(
        path := f"{data_dir}/{name}.parquet"
    ):
        raise FileNotFoundError(path)
    reader = spark.readStream.schema(_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain streaming source path must be a directory, but a glob can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def stream_deliveries(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream delivered files, starting with the table's oldest Parquet files."""
    return _stream_input(spark, data_dir, "raw_files", files_per_batch)


def stream_quotes(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream quotes, starting with the table's oldest Parquet files."""
    return _stream_input(spark, data_dir, "incoming_rates", files_per_batch)
