"""A mean without extremes: drop the sizes above a multiple of the mean, until none is left to drop.

No job is repeated for this. What remains is always the smallest sizes, and a size goes exactly if
it and every larger one exceed the limit set by the sizes up to themselves. One sort with a running
mean finds those, and a fold over these few counts the passes that dropping them would take.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    when,
)

from ratetide.functions.numeric import exceeds_with_tolerance


def _with_running_limits(sizes: DataFrame, key: str, factor: float) -> DataFrame:
    """Add each size's ``position`` from the smallest, and the ``mean`` and ``limit`` up to it."""
    upwards = Window.partitionBy(key).orderBy("size")
    up_to_here = upwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return sizes.withColumns(
        {"position": row_number().over(upwards), "mean": avg("size").over(up_to_here)}
    ).withColumn("limit", col("mean") * factor)


def _count_passes(dropped: Column) -> Column:
    """From the largest size down, each one that the current limit spares starts another pass."""

    def next_drop(current: Column, extreme: Column) -> Column:
        another = struct(
            (current["passes"] + 1).alias("passes"), extreme["limit"].alias("limit")
        )
        return when(
            exceeds_with_tolerance(extreme["size"], current["limit"]), current
        ).otherwise(another)

    start = struct(lit(0).alias("passes"), lit(float("inf")).alias("limit"))
    return aggregate(sort_array(dropped, asc=False), start, next_drop)["passes"]


def clipped_means(sizes: DataFrame, key: str, factor: float) -> DataFrame:
    """Per key: ``count``, ``raw_mean``, ``passes``, ``dropped`` and ``clipped_mean``.

    ``sizes`` has a non-negative ``size`` for each day of a daily series.
    """
    position = col("position")
    is_extreme = exceeds_with_tolerance(col("size"), col("limit"))
    if_extreme = when(is_extreme, struct(position, "size", "limit"))
    dropped = F.filter("extremes", lambda extreme: extreme["position"] > col("kept"))
    return (
        _with_running_limits(sizes, key, factor)
        .groupBy(key)
        .agg(
            count("*").alias("count"),
            max_by("mean", position).alias("raw_mean"),
            F.max(when(~is_extreme, position)).alias("kept"),
            max_by("mean", when(~is_extreme, position)).alias("clipped_mean"),
            collect_list(if_extreme).alias("extremes"),
        )
        .withColumns(
            {"passes": _count_passes(dropped), "dropped": col("count") - col("kept")}
        )
        .drop("kept", "extremes")
    )
