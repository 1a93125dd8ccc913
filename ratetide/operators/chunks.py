"""Skew-tolerant window operations on series of any length, such as all quotes of a hot symbol.

A window partitioned by key would sort such a series in one task. Instead, hot keys are split into
chunks of roughly equal size, the chunks are processed in parallel, and only their boundary rows
are combined. Every other key is a single chunk and is shuffled only once.

The key and order columns must uniquely identify a row. Exact duplicates are allowed and count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lag,
    lead,
    spark_partition_id,
    struct,
)

from ratetide.session import materialize, get_shuffle_partitions

HOT_KEY_ROW_THRESHOLD = 100_000
# Caps the broadcast size. Any further key holds too small a share of the rows to need chunking.
_MAX_HOT_KEYS = 10_000


def chunk_window(key_cols: Sequence[str], order_cols: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*key_cols, "chunk").orderBy(*order_cols)


def chunk_hot_keys(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    row_threshold: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Deduplicate rows and add a ``chunk`` column.

    ``chunk`` increases with the sort order for keys with more than ``row_threshold`` rows, and is
    null for all other keys. Spark computes range bounds once per shuffle, so a retried task assigns
    the same chunk IDs.
    """
    hot_key_counts = df.groupBy(*key_cols).count().where(col("count") > row_threshold)
    hot_keys = broadcast(
        materialize(
            hot_key_counts.orderBy(desc("count"), *key_cols).limit(_MAX_HOT_KEYS)
        )
    )
    chunked = (
        df.join(hot_keys, list(key_cols), "left_semi")
        # Range partitioning cannot split identical rows across partitions, so deduplicate first.
        .distinct()
        .repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *key_cols, *order_cols
        )
        .withColumn("chunk", spark_partition_id())
    )
    sort_key = struct(*order_cols)
    return (
        df.join(hot_keys, list(key_cols), "left_anti")
        .unionByName(chunked, allowMissingColumns=True)
        .withColumn(
            "is_copy",
            sort_key.eqNullSafe(lag(sort_key).over(chunk_window(key_cols, order_cols))),
        )
        .where(~col("is_copy"))
        .drop("is_copy")
    )


def with_lag(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
    row_threshold: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Add ``output_col``, the per-key lag of the non-null ``value_col``; null on a key's first row."""
    window = chunk_window(key_cols, order_cols)
    prev_value = lag(value_col).over(window)
    next_value = lead(value_col).over(window)
    is_chunked = col("chunk").isNotNull()
    lagged = materialize(
        chunk_hot_keys(df, key_cols, order_cols, row_threshold).select(
            *df.columns,
            prev_value.alias(output_col),
            (is_chunked & (prev_value.isNull() | next_value.isNull())).alias("at_edge"),
        )
    )
    cross_chunk_lag = lag(value_col).over(
        Window.partitionBy(*key_cols).orderBy(*order_cols)
    )
    boundary_rows = lagged.where("at_edge").withColumn(
        output_col, coalesce(output_col, cross_chunk_lag)
    )
    return lagged.where("NOT at_edge").unionByName(boundary_rows).drop("at_edge")
