"""Tests for reading and landing delivered files. All content, malformed or not, is synthetic."""

import hashlib
import os
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from ratetide.sources.folders import list_files
from tests.support import HEADER, assert_rows_equal, deliveries, make_df

EDGE_CASE_FILE = (
    '\ufeffdate,"currency",desk,exchange_rate,currency_name\r\n'
    '2025-07-01,AAA,x,1.5,"Crown, ""new"""\r\n'
    "\r\n"
    ' 2025-07-02,"NA",,NaN,5" coin\n'
    "2025-07-03,AAA,1.5\n"
    "2025-07-04,AAA,x,1.5,Crown,surplus\n"
    '2025-07-05,AAA,x,1.5,"cut o'
)
EDGE_CASE_RECORDS = [
    (2, False, "AAA", 'Crown, "new"', "1.5", "2025-07-01"),
    (4, False, None, '5" coin', None, " 2025-07-02"),
    *((line_no, True, None, None, None, None) for line_no in (5, 6, 7)),
]
LONG_FILE = "\n".join(
    [HEADER, *(f"AAA,Crown,{line_no},2025-07-01" for line_no in range(2, 3503))]
)


def make_deliveries_df(spark, *files, first_id=1):
    return make_df(spark, "raw_files", deliveries(*files, first_id=first_id))


def listing(spark, directory):
    files_df = list_files(str(directory), make_deliveries_df(spark))
    return files_df.withColumn("stored_name", col("file_name"))


def expected_file_metadata(name, file_id, delivery_count, content):
    return (
        name,
        name,
        file_id,
        delivery_count,
        len(content),
        hashlib.sha256(content).hexdigest(),
    )


def read_raw_zone_files(raw_zone):
    return {path.name: path.read_bytes() for path in Path(raw_zone.folder).iterdir()}


def test_landing_preserves_bytes_of_latest_delivery_per_file_name(spark, warehouse):
    raw_zone = warehouse.raw_zone
    raw_zone.land(
        make_deliveries_df(spark, ("a.csv", "first"), ("empty.gz", ""), first_id=5)
    )
    raw_zone.land(make_deliveries_df(spark, ("a.csv", EDGE_CASE_FILE), first_id=9))
    raw_zone.land(
        make_deliveries_df(spark, ("a.csv", "overtaken on its way"), first_id=7)
    )
    assert read_raw_zone_files(raw_zone) == {
        "a.csv": EDGE_CASE_FILE.encode(),
        "empty.gz": b"",
    }
    assert_rows_equal(
        raw_zone.describe(),
        [
            expected_file_metadata("a.csv", 9, 3, EDGE_CASE_FILE.encode()),
            expected_file_metadata("empty.gz", 6, 1, b""),
        ],
    )


def test_landing_is_idempotent(spark, warehouse):
    raw_zone = warehouse.raw_zone
    deliveries_df = make_deliveries_df(spark, ("a.csv", "text"))
    raw_zone.land(deliveries_df)
    stat_before = Path(raw_zone.folder, "a.csv").stat()
    raw_zone.land(deliveries_df)
    assert Path(raw_zone.folder, "a.csv").stat().st_mtime_ns == stat_before.st_mtime_ns
    assert_rows_equal(
        raw_zone.describe(), [expected_file_metadata("a.csv", 1, 1, b"text")]
    )


def test_landing_prevents_path_traversal(spark, warehouse):
    raw_zone = warehouse.raw_zone
    raw_zone.land(make_deliveries_df(spark, ("../outside.csv", "one"), ("..", "two")))
    contents = read_raw_zone_files(raw_zone)
    contents_by_file_name = {
        row.file_name: contents[row.stored_name] for row in raw_zone.listing().collect()
    }
    assert contents_by_file_name == {"../outside.csv": b"one", "..": b"two"}
    assert not Path(warehouse.root, "outside.csv").exists()
