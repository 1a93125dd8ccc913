"""Competition ranking (1 plus the number of higher-ranked rows) without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, log1p, rank, signum

BANDS_PER_LOG_UNIT = 256


def filter_top_ranked(
    df: DataFrame,
    order_by: Column,
    max_rank: int,
    rank_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the rows ranked ``max_rank`` or better by ``order_by`` in each group, including ties.

    Spark plans this filter as a window group limit on both sides of the shuffle, so each task emits
    only its local top rows.
    """
    rank_expr = rank().over(Window.partitionBy(*by).orderBy(order_by))
    return (
        df.withColumn(rank_col, rank_expr)
        .where(col(rank_col) <= max_rank)
        .withColumn(rank_col, col(rank_col).cast("bigint"))
    )


def rank_distinct_values(
    df: DataFrame, value_col: str, rank_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and distinct non-null ``value_col``, with its descending rank.

    Ties are aggregated before the shuffle. Values are then binned into narrow log-scale bands and
    counted within each band in parallel. Only the band totals go to a single task: under 25,000 for
    any percent change between two rates. Bands depend only on the value, not on sampling, so ranks
    are deterministic across task retries.
    """
    scaled = signum(value_col) * log1p(F.abs(value_col)) * BANDS_PER_LOG_UNIT
    banded = df.where(col(value_col).isNotNull()).select(
        *by, value_col, floor(scaled).alias("band")
    )

    def count_preceding_rows(partition_cols: Sequence[str], order_col: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(desc(order_col))
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("count").over(running_window) - col("count")

    band_offsets = (
        banded.groupBy(*by, "band")
        .count()
        .select(*by, "band", count_preceding_rows(by, "band").alias("far"))
    )
    within_band_offsets = (
        banded.groupBy(*by, "band", value_col)
        .count()
        .withColumn("near", count_preceding_rows([*by, "band"], value_col))
    )
    return within_band_offsets.join(band_offsets, [*by, "band"]).select(
        *by, value_col, (col("far") + col("near") + 1).alias(rank_col)
    )


def with_ranks(df: DataFrame, *value_cols: str, by: Sequence[str] = ()) -> DataFrame:
    """Add a descending ``<value_col>_rank`` for each value column. Null values get a null rank.

    ``df`` is read several times, so materialize it first if it is expensive to compute.
    """
    ranked = df
    for value_col in value_cols:
        ranks = rank_distinct_values(df, value_col, f"{value_col}_rank", by)
        ranked = ranked.join(ranks, [*by, value_col], "left")
    return ranked.select(
        *df.columns, *(f"{value_col}_rank" for value_col in value_cols)
    )
