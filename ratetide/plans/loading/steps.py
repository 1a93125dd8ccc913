"""Load steps shared by the batch and streaming jobs.

A load quarantines invalid input, commits new currencies, and then commits new rates. The first
value per key is kept and stored rows never change, so every step is idempotent and safe to retry.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from ratetide.operators.quotes import get_first_quotes, get_rejected_quotes
from ratetide.operators.records import (
    checked,
    condensed,
    first_currencies,
    first_rates,
    loadable,
    unloadable,
)
from ratetide.schemas import RATE_KEY, SYMBOL_COL
from ratetide.session import materialize
from ratetide.sources.rate_files import RECORD_ORDER, RateFiles
from ratetide.sources.scratch import scratch_table
from ratetide.sources.table import Table
from ratetide.sources.warehouse import ConstraintError, SourceKind, Warehouse

FEED_ORDER = ("row_id",)
_SOURCE_KIND_BY_ORDER = {FEED_ORDER: SourceKind.RECORD, RECORD_ORDER: SourceKind.FILE}

logger = logging.getLogger(__name__)


class OutOfOrderError(RuntimeError):
    """Raised when a batch contains input that precedes input already processed."""

    def __init__(self, input_label: str):
        super().__init__(
            f"{input_label} came in a later batch than one that arrived after it; write the files in "
            "the order of their ids, or take them as one batch"
        )


class LoadResult(NamedTuple):
    """The rows that a load inserted into the currency and rates tables."""

    currencies: DataFrame
    rates: DataFrame


def commit_currencies(
    warehouse: Warehouse, records: DataFrame, order_cols: Sequence[str], tag: str = ""
) -> DataFrame:
    """Insert new symbols into the currency table and return the inserted rows."""
    currencies = _SOURCE_KIND_BY_ORDER[tuple(order_cols)].stamp(
        first_currencies(records, order_cols)
    )
    return warehouse.currency.insert_absent(currencies, tag)


def commit_rates(
    warehouse: Warehouse,
    validated_records: DataFrame,
    order_cols: Sequence[str],
    tag: str = "",
) -> DataFrame:
    """Atomically insert rates for new (symbol, date) keys and return the inserted rows."""
    return warehouse.rates.insert_absent(
        _SOURCE_KIND_BY_ORDER[tuple(order_cols)].stamp(
            first_rates(validated_records, order_cols)
        ),
        tag,
        keys=loadable(validated_records),
        check=warehouse.require_known_symbols,
    )


def load_records(
    warehouse: Warehouse,
    validated_records: DataFrame,
    order_cols: Sequence[str],
    quarantine: Table,
    tag: str = "",
    strict: bool = False,
) -> LoadResult:
    """Quarantine invalid records, then commit new currencies and new rates.

    Each step scans the records, so they should be backed by a table. If ``strict``, any rejected
    record fails the load before either commit.
    """
    invalid_records = unloadable(validated_records)
    quarantine.insert_absent(invalid_records, tag, keys=invalid_records)
    if strict and (
        example := invalid_records.where(col("outcome") == "rejected").first()
    ):
        raise ConstraintError(
            f"a strict load takes no faulty records, such as {example}"
        )
    currencies = commit_currencies(warehouse, validated_records, order_cols, tag)
    return LoadResult(
        currencies, commit_rates(warehouse, validated_records, order_cols, tag)
    )


def load_feed(
    warehouse: Warehouse, feed: DataFrame, strict: bool = False
) -> LoadResult:
    """Load raw feed records, staging them so they are read and parsed only once."""
    with scratch_table(
        condensed(checked(feed.drop("delivered_at")), *FEED_ORDER)
    ) as records:
        quarantine = warehouse.feed_quarantine
        return load_records(warehouse, records, FEED_ORDER, quarantine, strict=strict)


def report_skipped_files(warehouse: Warehouse, files: RateFiles, tag: str = "") -> None:
    """Record CSV files whose header is missing a required column, and log a warning."""
    table = warehouse.skipped_files
    if count := table.insert_absent(files.lacking_columns(), tag).count():
        logger.warning("%d CSV files lack a needed column; see %s", count, table.path)


def parse_and_validate_files(files: RateFiles) -> DataFrame:
    """Parse and validate the files' records, keeping the raw line only for invalid ones."""
    reason = when(col("malformed"), "malformed").otherwise(col("reason"))
    return (
        checked(files.records())
        .withColumn("reason", reason)
        .withColumn("line", when(col("reason").isNotNull(), col("line")))
        .drop("exchange_rate", "date_text")
    )


def load_files(
    warehouse: Warehouse, files: RateFiles, strict: bool = False
) -> LoadResult:
    """Load rate files, staging the records so each line is parsed only once."""
    report_skipped_files(warehouse, files)
    with scratch_table(parse_and_validate_files(files)) as records:
        quarantine = warehouse.file_quarantine
        return load_records(warehouse, records, RECORD_ORDER, quarantine, strict=strict)


def quarantine_invalid_quotes(
    warehouse: Warehouse, quotes: DataFrame, tag: str = ""
) -> None:
    """Quarantine quotes that are incomplete or have an unknown symbol."""
    rejected_quotes = get_rejected_quotes(quotes, warehouse.currency.read())
    warehouse.quote_quarantine.insert_absent(rejected_quotes, tag)


def load_quotes(warehouse: Warehouse, quotes: DataFrame, tag: str = "") -> DataFrame:
    """Insert the first quote for each new date of a known symbol, and return the inserted rates.

    Raises ``OutOfOrderError`` if a quote precedes the one already stored for its symbol and date.
    """

    def build_new_rates() -> DataFrame:
        first_quotes = materialize(
            get_first_quotes(quotes).join(warehouse.currency.read(), SYMBOL_COL, "semi")
        )
        stored = warehouse.rates.near(first_quotes).select(
            *RATE_KEY,
            lit(True).alias("is_stored"),
            SourceKind.QUOTE.ids().alias("stored_quote"),
        )
        joined = materialize(first_quotes.join(stored, RATE_KEY, "left"))
        if late_quote := joined.where(col("source_id") < col("stored_quote")).first():
            raise OutOfOrderError(f"quote {late_quote.source_id}")
        return SourceKind.QUOTE.stamp(joined.where(col("is_stored").isNull()))

    quarantine_invalid_quotes(warehouse, quotes, tag)
    return warehouse.rates.append_once(build_new_rates, tag)
