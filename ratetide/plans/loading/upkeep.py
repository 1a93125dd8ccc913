"""Small-file compaction to keep reads of monthly rate partitions efficient."""

from __future__ import annotations

import logging

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, trunc

from ratetide.functions.calendar import month_number
from ratetide.schemas import DATE_COL, RATE_COL, SYMBOL_COL
from ratetide.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def compact(warehouse: Warehouse) -> None:
    """Compact the main tables, skipping partitions that are already compacted.

    Replaced files are deleted if this run wrote them. Files from other runs are logged for an
    operator to remove once no query is reading them.
    """
    for table in (
        warehouse.currency,
        warehouse.rates,
        warehouse.metrics,
        warehouse.month_totals,
    ):
        table.compact()
        for folder in table.remove_replaced():
            logger.info("%s has been replaced and may be removed", folder)


def compact_and_describe(warehouse: Warehouse) -> DataFrame:
    """Run ``compact`` and return a monthly rates summary with file counts before and after."""
    spark, table = warehouse.spark, warehouse.rates
    counts_before = table.file_counts()
    compact(warehouse)
    counts_after = table.file_counts()
    columns = {
        "month": list(counts_after),
        "files_before": [counts_before[month] for month in counts_after],
        "files_after": list(counts_after.values()),
    }
    file_counts = spark.createDataFrame(
        pa.table(columns, pa.schema(dict.fromkeys(columns, pa.int64())))
    )
    by_month = table.read().groupBy(trunc(DATE_COL, "month").alias("rate_month"))
    summary = by_month.agg(
        count("*").alias("rate_rows"),
        count_distinct(SYMBOL_COL).alias("symbols"),
        F.sum(col(RATE_COL).cast("decimal(28,6)")).alias("rate_sum"),
    )
    return summary.join(
        file_counts, month_number(col("rate_month")) == file_counts.month
    ).drop("month")


def compact_rates_table(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compact the small files left in the rates table by daily loads; return a monthly summary.

    Compaction is atomic and leaves the data unchanged, and a second run rewrites nothing.
    Rates that the warehouse has so far read in place are rewritten into monthly partitions.
    """
    return compact_and_describe(Warehouse.over(spark, data_dir, root))
