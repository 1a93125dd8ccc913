"""Dry-run audits of feed deliveries: what a load would insert, discard or round."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    substring,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from ratetide.functions.fields import is_missing, needs_rounding
from ratetide.functions.numeric import percent_change
from ratetide.operators.records import checked, loadable
from ratetide.schemas import DATE_COL, NAME_COL, RATE_COL, RATE_KEY, SYMBOL_COL
from ratetide.session import materialize
from ratetide.sources.inputs import read_currency, read_feed, read_rates

# 2**14 entries per sketch: exact up to that many values, then a standard error below 1 percent.
SKETCH_SIZE_LOG2 = 14


def _classify_records(feed: DataFrame, rates: DataFrame) -> DataFrame:
    """Count ``unloadable``, ``stored`` and ``new`` records per delivery and key.

    The symbol, date and ``first_row_id`` are populated only for new keys.
    """
    is_loadable = col("reason").isNull()
    key_counts = (
        checked(feed)
        .groupBy(
            "delivery_id",
            when(is_loadable, col("currency")).alias(SYMBOL_COL),
            when(is_loadable, col(DATE_COL)).alias(DATE_COL),
        )
        .agg(count("*").alias("rows"), F.min("row_id").alias("first_row_id"))
    )
    stored = rates.select(*RATE_KEY, lit(True).alias("is_stored"))
    is_new = col(SYMBOL_COL).isNotNull() & col("is_stored").isNull()
    categories = {
        "unloadable": col(SYMBOL_COL).isNull(),
        "stored": col("is_stored"),
        "new": is_new,
    }
    return key_counts.join(stored, RATE_KEY, "left").select(
        "delivery_id",
        *(when(is_new, col(name)).alias(name) for name in (*RATE_KEY, "first_row_id")),
        *(
            when(condition, col("rows")).otherwise(0).alias(name)
            for name, condition in categories.items()
        ),
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unloadable, already stored, duplicate and new records in each delivery.

    Each record counts in the first matching category, so the counts sum to ``rows_read``. A
    duplicate shares its symbol and date with an earlier record in any delivery. Nothing is loaded.
    """
    categories = ("unloadable", "stored", "new")
    # One aggregation yields the category counts per delivery and the first delivery per new key.
    stats = (
        _classify_records(read_feed(spark, data_dir), read_rates(spark, data_dir))
        .groupingSets([["delivery_id"], RATE_KEY], "delivery_id", *RATE_KEY)
        .agg(
            min_by("delivery_id", "first_row_id").alias("winner"),
            *(F.sum(name).alias(name) for name in categories),
        )
    )
    is_delivery_total = col("delivery_id").isNotNull()
    unloadable, already_stored, new = (
        F.sum(when(is_delivery_total, col(name))) for name in categories
    )
    inserted = count_if(~is_delivery_total)
    return (
        stats.where(is_delivery_total | col("winner").isNotNull())
        .groupBy(coalesce("delivery_id", "winner").alias("delivery_id"))
        .agg(
            (unloadable + already_stored + new).alias("rows_read"),
            unloadable.alias("rows_unloadable"),
            already_stored.alias("rows_already_stored"),
            (new - inserted).alias("rows_repeated"),
            inserted.alias("rows_inserted"),
        )
    )


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered rates that differ from the stored rate, which a load silently discards.

    Records are not aggregated before the join, so adaptive query execution must split skewed keys.
    """
    delivered = loadable(checked(read_feed(spark, data_dir))).select(
        "row_id", *RATE_KEY, col("rate").alias("delivered_rate")
    )
    stored = read_rates(spark, data_dir).withColumnRenamed(RATE_COL, "stored_rate")
    new_rate = col("delivered_rate")
    old_rate = col("stored_rate")
    return (
        delivered.join(stored, RATE_KEY)
        .where(new_rate != old_rate)
        .select(
            "row_id",
            *RATE_KEY,
            old_rate,
            new_rate,
            percent_change(new_rate, old_rate).alias("pct_difference"),
        )
    )


def currency_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conflicting names delivered for each symbol, flagging the stored one.

    Names that differ only in case or whitespace also conflict, since loads do not normalize text.
    """
    name_variants = materialize(
        read_feed(spark, data_dir)
        .where(~is_missing(col("currency")) & ~is_missing(col(NAME_COL)))
        .groupBy(col("currency").alias(SYMBOL_COL), NAME_COL)
        .agg(count("*").alias("row_count"), F.min("row_id").alias("first_row_id"))
    )
    stored = read_currency(spark, data_dir).withColumnRenamed(NAME_COL, "stored_name")
    conflicts = (
        name_variants.groupBy(SYMBOL_COL)
        .count()
        .where("count > 1")
        .join(stored, SYMBOL_COL, "left")
    )
    return name_variants.join(conflicts, SYMBOL_COL).select(
        *name_variants.columns,
        col(NAME_COL).eqNullSafe(col("stored_name")).alias("is_stored"),
    )


def precision_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each currency's precision loss from rounding rates to six decimal places.

    Only currencies with a rounded record are listed. Rates that round to 0 are also counted
    separately and have a relative error of 1.
    """
    is_rounded = col("is_rounded")
    is_zero = col("rate") == 0
    raw_rate = col(RATE_COL).try_cast("decimal(37,25)")
    relative_error = when(is_zero, 1.0).otherwise(
        F.abs(percent_change(col("rate"), raw_rate)) / 100
    )
    return (
        loadable(checked(read_feed(spark, data_dir)))
        .withColumn("is_rounded", needs_rounding(col(RATE_COL)))
        .groupBy(SYMBOL_COL)
        .agg(
            count("*").alias("loadable_rows"),
            count_if(is_rounded).alias("rounded_rows"),
            count_if(is_rounded & is_zero).alias("zeroed_rows"),
            F.max(when(is_rounded, relative_error)).alias("max_relative_error"),
        )
        .where(col("rounded_rows") > 0)
    )


def approx_feed_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct symbols and (symbol, date) keys per delivery date to help size a load.

    Theta sketches keep the smallest hashes of a set, so estimates are unaffected by duplicates or
    row order, and the daily sketches can be merged into a running total.
    """
    symbol = col("currency")
    date_text = col("date_text")
    key_hash = xxhash64(symbol, substring(date_text, 1, 10))
    daily_sketches = (
        read_feed(spark, data_dir)
        .where(~is_missing(symbol) & ~is_missing(date_text))
        .groupBy(col("delivered_at").cast("date").alias("delivery_date"))
        .agg(
            count("*").alias("row_count"),
            theta_sketch_agg(symbol, SKETCH_SIZE_LOG2).alias("symbols"),
            theta_sketch_agg(key_hash, SKETCH_SIZE_LOG2).alias("keys"),
        )
    )
    # An unpartitioned window is safe: it processes one fixed-size sketch per calendar day.
    date_window = Window.orderBy("delivery_date")
    cumulative_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative_keys = theta_union_agg("keys", SKETCH_SIZE_LOG2).over(cumulative_window)
    return daily_sketches.select(
        "delivery_date",
        "row_count",
        theta_sketch_estimate("symbols").alias("approx_symbols"),
        theta_sketch_estimate("keys").alias("approx_keys"),
        theta_sketch_estimate(cumulative_keys).alias("approx_keys_so_far"),
    )
