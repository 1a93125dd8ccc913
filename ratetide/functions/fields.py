"""Parsing of string fields in raw records. Values are never trimmed or case-folded."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    length,
    lit,
    lower,
    replace,
    rtrim,
    substring,
    substring_index,
    when,
)

from ratetide.schemas import RATE_SCALE, RATE_TYPE

# Sentinel strings that sources use for missing values.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "NULL", "null")

# Validate the format first, since Spark's casts also accept whitespace, 'Infinity', '2025-07', etc.
_NUMBER_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"


def is_missing(text: Column) -> Column:
    return text.isNull() | text.isin(*MISSING_TOKENS)


def null_if_missing(text: Column) -> Column:
    return when(~text.isin(*MISSING_TOKENS), text)


def is_longer_than(text: Column, max_length: int) -> Column:
    """Return whether ``text`` exceeds ``max_length`` code points; false for missing values."""
    return ~is_missing(text) & (length(text) > max_length)


def is_number(text: Column) -> Column:
    """Return whether ``text`` is an ASCII decimal number with optional sign, point and exponent."""
    return text.rlike(_NUMBER_PATTERN)


def _has_exponent(number: Column) -> Column:
    return number.contains("e") | number.contains("E")


def parse_rate(text: Column) -> Column:
    """Parse as ``RATE_TYPE``, rounding half away from zero; null if malformed or too large."""
    decimal_value = text.try_cast(RATE_TYPE)
    # Check the magnitude first: an exponent like e-999999999 makes the cast build a huge decimal.
    magnitude = F.abs(text.try_cast("double"))
    scientific_value = when(magnitude < 1e-7, lit(0).cast(RATE_TYPE)).when(
        magnitude < 1e13, decimal_value
    )
    return when(
        is_number(text),
        when(_has_exponent(text), scientific_value).otherwise(decimal_value),
    )


def parse_day(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` string as a date; null otherwise."""
    return when(text.rlike(_DATE_PATTERN), substring(text, 1, 10).try_cast("date"))


def needs_rounding(number: Column) -> Column:
    """Return whether a numeric string has a non-zero digit beyond ``RATE_SCALE`` decimal places.

    The check inspects the digits directly, so it is exact for numbers of any length.
    """
    text = lower(number)
    mantissa = substring_index(text, "e", 1)
    exponent = substring_index(text, "e", -1).try_cast("double")
    integer_part = substring_index(mantissa, ".", 1)
    trimmed_digits = rtrim(replace(mantissa, lit(".")), lit("0"))
    scale = length(trimmed_digits) - length(integer_part) - exponent
    scientific_exceeds_scale = ~trimmed_digits.isin("", "+", "-") & (scale > RATE_SCALE)
    plain_exceeds_scale = number.rlike(rf"\.[0-9]{{{RATE_SCALE}}}0*+[1-9]")
    return when(_has_exponent(number), scientific_exceeds_scale).otherwise(
        plain_exceeds_scale
    )
