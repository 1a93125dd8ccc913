"""Database-style constraint checks: not-null, type, length, primary key and foreign key."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    min_by,
    struct,
    when,
)

from ratetide.functions.fields import is_missing, is_longer_than
from ratetide.operators.quotes import with_orphan_flag
from ratetide.operators.records import CURRENCY_FAULTS, EMPTY_REASONS, checked, loadable
from ratetide.schemas import (
    DATE_COL,
    MAX_NAME_LENGTH,
    MAX_SYMBOL_LENGTH,
    NAME_COL,
    RATE_COL,
    RATE_KEY,
    SYMBOL_COL,
)
from ratetide.sources.inputs import read_currency, read_feed, read_quotes, read_rates


def _with_known_flag(counts: DataFrame, currency: DataFrame) -> DataFrame:
    """Add an ``is_known`` flag for whether each aggregated row's symbol exists in ``currency``."""
    known_symbols = currency.select(SYMBOL_COL, lit(True).alias("is_known"))
    return counts.join(known_symbols, SYMBOL_COL, "left").fillna({"is_known": False})


def _unpivot_checks(
    stats: DataFrame, checks: Iterable[str], **col_patterns: str
) -> DataFrame:
    """Unpivot a single row of statistics into one row per check.

    ``col_patterns`` maps each output column to the name pattern of its source columns.
    """

    def build_struct(check: str) -> Column:
        values = (
            col(pattern.format(check)).alias(name)
            for name, pattern in col_patterns.items()
        )
        return struct(lit(check).alias("check_name"), *values)

    return stats.select(inline(array(*map(build_struct, checks))))


def _build_field_checks() -> dict[str, Column]:
    """Build a violation predicate for each row-level constraint on validated records."""
    symbol = col("currency")
    rate_text = col(RATE_COL)
    date_text = col("date_text")
    return {
        "symbol_not_null": is_missing(symbol),
        "symbol_length": is_longer_than(symbol, MAX_SYMBOL_LENGTH),
        "name_length": is_longer_than(col(NAME_COL), MAX_NAME_LENGTH),
        "rate_not_null": is_missing(rate_text),
        "rate_type": ~is_missing(rate_text) & col("rate").isNull(),
        "date_not_null": is_missing(date_text),
        "date_type": ~is_missing(date_text) & col(DATE_COL).isNull(),
    }


def _compute_symbol_stats(
    records: DataFrame, conditions: dict[str, Column]
) -> DataFrame:
    """Compute the match count and first matching row ID for each condition, per symbol.

    Unloadable records are grouped under a null symbol.
    """
    row_id = col("row_id")
    symbol = when(col("reason").isNull(), col("currency"))
    return records.groupBy(symbol.alias(SYMBOL_COL)).agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
        *(
            F.min(when(condition, row_id)).alias(f"{name}_first")
            for name, condition in conditions.items()
        ),
    )


def _compute_key_stats(records: DataFrame) -> DataFrame:
    """Count the distinct keys among loadable records and find the first duplicate's row ID."""
    # Spark also applies this limit before the shuffle, so a hot key shuffles two rows per task.
    row_number = F.row_number().over(Window.partitionBy(*RATE_KEY).orderBy("row_id"))
    first_two = (
        loadable(records).withColumn("place", row_number).where(col("place") <= 2)
    )
    return first_two.agg(
        count_if(col("place") == 1).alias("keys"),
        F.min(when(col("place") == 2, col("row_id"))).alias("first_repeat"),
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each constraint's violation count and first violating record before a load.

    A record can violate several constraints. ``primary_key`` counts loadable records that duplicate
    an earlier (symbol, date) key, and ``foreign_key`` counts those whose symbol is not stored yet.
    """
    records = checked(read_feed(spark, data_dir))
    field_checks = _build_field_checks()
    conditions = {**field_checks, "loadable": col("reason").isNull()}
    is_orphan = ~col("is_known")
    stats = (
        _with_known_flag(
            _compute_symbol_stats(records, conditions), read_currency(spark, data_dir)
        )
        .unionByName(_compute_key_stats(records), allowMissingColumns=True)
        .agg(
            *(F.sum(check).alias(check) for check in field_checks),
            *(
                F.min(f"{check}_first").alias(f"{check}_first")
                for check in field_checks
            ),
            (F.sum("loadable") - F.sum("keys")).alias("primary_key"),
            F.min("first_repeat").alias("primary_key_first"),
            F.sum(when(is_orphan, col("loadable"))).alias("foreign_key"),
            F.min(when(is_orphan, col("loadable_first"))).alias("foreign_key_first"),
        )
    )
    checks = [*field_checks, "primary_key", "foreign_key"]
    check_results = _unpivot_checks(
        stats, checks, violations="{}", first_row_id="{}_first"
    )
    return check_results.fillna({"violations": 0})


def count_table_violations(currency: DataFrame, rates: DataFrame) -> DataFrame:
    """Count violations of each constraint on the currency and rates tables (all 0 if valid)."""

    def count_violations(
        table_name: str, key_stats: DataFrame, checks: dict[str, Column]
    ) -> DataFrame:
        sums = (
            coalesce(F.sum(expr), lit(0)).alias(check) for check, expr in checks.items()
        )
        counts = _unpivot_checks(key_stats.agg(*sums), checks, violations="{}")
        return counts.select(lit(table_name).alias("table_name"), "*")

    row_count = col("rows")
    symbol = col(SYMBOL_COL)
    symbol_stats = currency.groupBy(SYMBOL_COL).agg(
        count("*").alias("rows"),
        count_if(length(NAME_COL) > MAX_NAME_LENGTH).alias("long_names"),
    )
    rate_stats = rates.groupBy(*RATE_KEY).agg(
        count("*").alias("rows"), count_if(col(RATE_COL).isNull()).alias("null_rates")
    )
    shared_checks = {
        "symbol_not_null": when(symbol.isNull(), row_count),
        "symbol_length": when(length(symbol) > MAX_SYMBOL_LENGTH, row_count),
        "primary_key": row_count - 1,
    }
    rate_checks = {
        "date_not_null": when(col(DATE_COL).isNull(), row_count),
        "rate_not_null": col("null_rates"),
        "foreign_key": when(symbol.isNotNull() & ~col("is_known"), row_count),
    }
    return count_violations(
        "currency", symbol_stats, {**shared_checks, "name_length": col("long_names")}
    ).unionByName(
        count_violations(
            "exchange_rates",
            _with_known_flag(rate_stats, symbol_stats),
            {**shared_checks, **rate_checks},
        )
    )


def stored_table_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored tables' key and column constraints, which Parquet does not enforce."""
    return count_table_violations(
        read_currency(spark, data_dir), read_rates(spark, data_dir)
    )


def strict_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a strict load would accept each delivery, or at which commit it would fail.

    An overlong symbol or name fails the currency commit; an unparseable rate or date fails the
    rates commit. Missing symbols, missing rates and duplicate keys do not cause a failure.
    """
    reason = col("reason")
    is_rejected = ~reason.isin(*EMPTY_REASONS)
    is_bad_currency = reason.isin(*CURRENCY_FAULTS)
    bad_currency_rows = count_if(is_bad_currency)
    bad_rate_rows = count_if(is_rejected & ~is_bad_currency)
    verdict = (
        when(bad_currency_rows > 0, "fails_at_currency")
        .when(bad_rate_rows > 0, "fails_at_rates")
        .otherwise("accepted")
    )
    return (
        checked(read_feed(spark, data_dir))
        .groupBy("delivery_id")
        .agg(
            count("*").alias("row_count"),
            bad_currency_rows.alias("bad_currency_rows"),
            bad_rate_rows.alias("bad_rate_rows"),
            verdict.alias("verdict"),
            F.min(when(is_rejected, col("row_id"))).alias("first_bad_row_id"),
        )
    )


def duplicate_rate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate (symbol, date) keys in the feed with the range of their rates.

    Only loadable records are included, with their rates rounded. ``first_rate`` is the value a load
    would keep.
    """
    return (
        loadable(checked(read_feed(spark, data_dir)))
        .groupBy(*RATE_KEY, "rate")
        .agg(count("*").alias("rows"), F.min("row_id").alias("first_row_id"))
        .groupBy(*RATE_KEY)
        .agg(
            F.sum("rows").alias("row_count"),
            count("*").alias("distinct_rates"),
            F.min("rate").alias("min_rate"),
            F.max("rate").alias("max_rate"),
            min_by("rate", "first_row_id").alias("first_rate"),
        )
        .where(col("row_count") > 1)
    )


def orphan_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quoted symbols that are missing from the dimension and would violate the foreign key.

    Quotes are deduplicated by ID. A symbol flagged ``too_long`` cannot be added to the dimension.
    """
    return (
        with_orphan_flag(read_quotes(spark, data_dir), read_currency(spark, data_dir))
        .where("is_orphan")
        .dropDuplicates(["quote_id"])
        .groupBy(SYMBOL_COL)
        .agg(
            count("*").alias("quotes"),
            count_distinct(col("quoted_at").cast("date")).alias("rate_days"),
            F.min("quote_id").alias("first_quote_id"),
        )
        .withColumn("too_long", length(SYMBOL_COL) > MAX_SYMBOL_LENGTH)
    )
