"""Date and time arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    datediff,
    floor,
    hour,
    least,
    lit,
    month,
    pmod,
    timestamp_add,
    year,
)

_REFERENCE_MONDAY = date(1970, 1, 5)


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return all dates from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(days=n) for n in range((end_date - start_date).days + 1)
    ]


def _weekdays_before(day: Column) -> Column:
    elapsed_days = datediff(day, lit(_REFERENCE_MONDAY))
    return floor(elapsed_days / 7) * 5 + least(pmod(elapsed_days, 7), lit(5))


def weekdays_between(start_date: Column, end_date: Column) -> Column:
    """Count the weekdays (Monday to Friday) between two dates, excluding both endpoints."""
    return _weekdays_before(end_date) - _weekdays_before(date_add(start_date, 1))


def hour_start(timestamp: Column) -> Column:
    """Truncate to the hour. ``date_trunc`` would shift the result around DST transitions."""
    return timestamp_add(
        "HOUR", hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def month_number(day: Column) -> Column:
    """Return the month of a date as a ``yyyyMM`` integer, such as 202506."""
    return year(day) * 100 + month(day)


def month_numbers(start_date: date, end_date: date = date.max) -> range:
    """Return the range spanning the ``month_number`` values of the two dates, inclusive."""
    return range(
        start_date.year * 100 + start_date.month,
        end_date.year * 100 + end_date.month + 1,
    )
