"""Lagged values and returns for daily series in long format."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, max_by

from ratetide.functions.numeric import percent_change
from ratetide.schemas import DATE_COL, RATE_COL, SYMBOL_COL


@dataclass(frozen=True)
class SeriesSpec:
    """Column names of a table with one row per ``key`` and ``date``.

    With ``strict``, a percent change from a value of 0 fails the job instead of being skipped.
    """

    key: str = SYMBOL_COL
    date: str = DATE_COL
    value: str = RATE_COL
    strict: bool = False

    @property
    def in_order(self) -> WindowSpec:
        """Window partitioned by key and ordered by date. Derived windows share one shuffle and sort.

        A key has at most 366 rows a year, so it cannot become a hot key. For series without that
        bound, see ``operators.chunks``.
        """
        return Window.partitionBy(self.key).orderBy(self.date)

    @property
    def so_far(self) -> WindowSpec:
        """Running window over a key's rows, up to and including the current row."""
        return self.in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)


RATES = SeriesSpec()


def with_previous(rates: DataFrame, series: SeriesSpec = RATES) -> DataFrame:
    """Add ``prev_date`` and ``prev_rate`` from the key's previous row, regardless of date gaps."""
    return rates.select(
        "*",
        lag(series.date).over(series.in_order).alias("prev_date"),
        lag(series.value).over(series.in_order).alias("prev_rate"),
    )


def with_returns(rates: DataFrame, series: SeriesSpec = RATES) -> DataFrame:
    """Add the lag columns and ``pct_change``, which is null on a key's first row and after a 0."""
    pct_change = percent_change(col(series.value), col("prev_rate"), series.strict)
    return with_previous(rates, series).withColumn("pct_change", pct_change)


def compute_returns(rates: DataFrame, series: SeriesSpec = RATES) -> DataFrame:
    """Compute ``pct_change`` and keep only the rows where it is defined."""
    has_divisor = (
        col("prev_rate").isNotNull() if series.strict else col("prev_rate") != 0
    )
    return with_returns(rates, series).where(has_divisor)


def compute_returns_between(
    rates: DataFrame, start_date: date, end_date: date, series: SeriesSpec = RATES
) -> DataFrame:
    """Compute returns for an inclusive date range, shuffling only one earlier row per key."""
    date_col = col(series.date)
    latest_prior_rates = (
        rates.where(date_col < start_date)
        .groupBy(series.key)
        .agg(
            F.max(date_col).alias(series.date),
            max_by(series.value, date_col).alias(series.value),
        )
    )
    period_rates = rates.where(date_col.between(start_date, end_date)).select(
        *latest_prior_rates.columns
    )
    return compute_returns(period_rates.unionByName(latest_prior_rates), series)


def split_at_dates(
    rates: DataFrame, dates: Sequence[date], series: SeriesSpec = RATES
) -> Iterator[DataFrame]:
    """Split ``rates`` into consecutive date ranges, starting a new range at each of ``dates``."""
    for start, end in zip([None, *dates], [*dates, None]):
        filtered = rates.where(col(series.date) >= start) if start else rates
        yield filtered.where(col(series.date) < end) if end else filtered
