"""Test that deployments persist across processes and their tables reject direct SQL writes."""

import subprocess
import sys
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

import ratetide
from ratetide import cli
from ratetide.sources import catalog
from ratetide.sources.warehouse import Warehouse
from tests.support import HEADER, make_daily_rates, deliveries, write_tables

LATER_FILE = f"{HEADER}\nAAA,Crown,3,2024-01-03\nNEW,Mark,1,2024-01-03\n"


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path / "data, new",
        currency=[("AAA", "Crown")],
        exchange_rates=make_daily_rates("AAA", [1, 2]),
        raw_files=deliveries(("later.csv", LATER_FILE)),
    )


@pytest.mark.parametrize("insert", ["INSERT INTO", "INSERT OVERWRITE"])
def test_rejects_direct_sql_insert(spark, data_dir, warehouse, insert):
    statement = f"{insert} refusing.exchange_rates VALUES ('AAA', DATE '2024-01-09', 1)"
    catalog.deploy(warehouse, "refusing")
    for expected_count in (0, 2):
        with pytest.raises(AnalysisException, match="single path"):
            spark.sql(statement)
        assert spark.table("refusing.exchange_rates").count() == expected_count
        Warehouse.over(spark, data_dir, warehouse.root)
    catalog.rollback(warehouse, "refusing")


def test_rollback_from_unattached_process_is_permanent(spark, warehouse):
    catalog.deploy(warehouse, "ended")
    catalog.detach(spark, "ended")
    cli.main(["rollback", warehouse.root, "ended"])
    with pytest.raises(LookupError, match="no deployment"):
        cli.main(["sql", warehouse.root, "ended", "SELECT * FROM ended.report_view"])
