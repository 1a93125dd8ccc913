"""Test field parsing against Python's Decimal and datetime. Malformed inputs are synthetic."""

import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ratetide.functions.fields import is_missing, needs_rounding, parse_day, parse_rate
from tests.samples import DATE_TEXTS, RATE_TEXTS
from tests.support import collect_rows

HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)

numbers = st.from_regex(
    r"[+-]?[0-9]{0,13}\.?[0459]{0,9}([eE][+-]?1?[0-9])?", fullmatch=True
)
days = st.from_regex(
    r"[0-2]0[0-2][0-4]-[01][0-3]-[0-3][019]( [0-2][34]:[56]0:[56]0)?", fullmatch=True
)


def evaluate(spark, texts, column_func):
    table = pa.table({"text": pa.array(texts, pa.string())})
    return collect_rows(
        spark.createDataFrame(table).select("text", column_func(col("text")))
    )


def parse_expected_rate(text):
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text or "", re.ASCII):
        return None
    if Decimal(text).copy_abs() >= Decimal("999999999999.9999995"):
        return None
    return Decimal(text).quantize(Decimal("0.000001"), ROUND_HALF_UP)


def parse_expected_date(text):
    if not re.fullmatch(r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?", text or "", re.ASCII):
        return None
    try:
        return datetime(*map(int, re.findall(r"\d+", text))).date()
    except ValueError:
        return None


@HYPOTHESIS_SETTINGS
@given(texts=st.lists(numbers | st.text("01.e+- \n", max_size=5), min_size=40))
@example(texts=RATE_TEXTS)
@example(
    texts=[
        "1e-999999999",
        "1e999999999",
        "0e999",
        "5e-7",
        "-4.9e-7",
        "1\n",
        "1d",
        "0x1",
    ]
)
@example(
    texts=["0" * 60 + "1", "0.0000004" + "9" * 60, "1" + "0" * 60 + "e-60", "9" * 60]
)
def test_rate_parsing_and_rounding_match_python_decimal(spark, texts):
    for text, rate in evaluate(spark, texts, parse_rate):
        assert rate == parse_expected_rate(text), text
    valid_texts = [text for text in texts if parse_expected_rate(text) is not None]
    for text, is_rounded in evaluate(spark, valid_texts, needs_rounding):
        assert is_rounded == (parse_expected_rate(text) != Decimal(text)), text


@HYPOTHESIS_SETTINGS
@given(texts=st.lists(days, min_size=40))
@example(
    texts=[*DATE_TEXTS, "2025-07-01T10:00:00", "2025-07-01\n", " 2025-07-01", "2025-07"]
)
def test_parses_only_valid_dates_in_supported_format(spark, texts):
    for text, parsed_date in evaluate(spark, texts, parse_day):
        assert parsed_date == parse_expected_date(text), text


def test_missing_markers_must_match_exactly(spark):
    missing = [None, "", "NA", "N/A", "NaN", "NULL", "null"]
    present = [" ", "na", "Null", "NA "]
    actual = dict(evaluate(spark, missing + present, is_missing))
    assert actual == {text: text in missing for text in missing + present}
