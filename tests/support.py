"""Test helpers for building input tables and comparing results."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from ratetide.crosscheck import expand_sql_fragments, load_job_sql

RATE = pa.decimal128(18, 6)
TEXT = pa.string()
TIME = pa.timestamp("us")
ID = pa.int64()
SCHEMAS = {
    "currency": {"currency_symbol": TEXT, "currency_name": TEXT},
    "exchange_rates": {
        "currency_symbol": TEXT,
        "rate_date": pa.date32(),
        "exchange_rate": RATE,
    },
    "rate_feed": {
        "row_id": ID,
        "delivery_id": ID,
        "delivered_at": TIME,
        "currency": TEXT,
        "currency_name": TEXT,
        "exchange_rate": TEXT,
        "date_text": TEXT,
    },
    "raw_files": {
        "file_id": ID,
        "file_name": TEXT,
        "delivered_at": TIME,
        "content": TEXT,
    },
    "incoming_rates": {
        "quote_id": ID,
        "currency_symbol": TEXT,
        "quoted_at": TIME,
        "exchange_rate": RATE,
        "received_at": TIME,
    },
}
DELIVERED_AT = datetime(2025, 7, 1, 6)
HEADER = "currency,currency_name,exchange_rate,date"


def make_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(SCHEMAS[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, table_name: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all tables as Parquet and return the directory path. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, ())),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[tuple]:
    table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(SCHEMAS[table_name])
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def make_daily_rates(
    symbol: str, values: Iterable, start: date = date(2024, 1, 1)
) -> list[tuple]:
    """Build rate rows for consecutive days. A ``None`` value skips that day."""
    return [
        (symbol, start + timedelta(days=offset), round(Decimal(str(value)), 6))
        for offset, value in enumerate(values)
        if value is not None
    ]


def make_feed(*records: tuple, first_id: int = 1) -> list[tuple]:
    """Build one delivery of ``rate_feed`` rows from ``(currency, name, rate, date)`` records."""
    return [
        (row_id, first_id, DELIVERED_AT, *record)
        for row_id, record in enumerate(records, first_id)
    ]


def deliveries(*files: tuple[str, str], first_id: int = 1) -> list[tuple]:
    """Build ``raw_files`` rows from ``(name, content)`` pairs in arrival order."""
    return [
        (file_id, name, DELIVERED_AT, content)
        for file_id, (name, content) in enumerate(files, first_id)
    ]


def quote(quote_id: int, symbol: str | None, quoted_at: str, rate: object) -> tuple:
    """Build a quote row whose ``received_at`` equals its ``quoted_at``."""
    timestamp = datetime.fromisoformat(quoted_at)
    return (
        quote_id,
        symbol,
        timestamp,
        None if rate is None else Decimal(str(rate)),
        timestamp,
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def _sort_key(row: tuple) -> tuple:
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0:.6g}" for value in row if isinstance(value, float)
    ]


def assert_rows_equal(
    actual: DataFrame | list[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows):
        if row != expected_row:
            assert row == tuple(
                (
                    pytest.approx(value, rel=1e-9, abs=1e-9)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            )


def run_sql(statement: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(data_dir) / f"{table_name}.parquet"
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(pattern)).create_view(table_name)
    return connection.sql(expand_sql_fragments(statement))


def assert_matches_sql(actual_df: DataFrame, job, data_dir: str) -> None:
    expected = run_sql(load_job_sql(job), data_dir)
    assert actual_df.columns == expected.columns
    assert_rows_equal(actual_df, expected.fetchall())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
