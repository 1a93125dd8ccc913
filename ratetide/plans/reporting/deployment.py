"""Deploy and query the SQL tables and report views, within one process or across several."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from ratetide import defaults
from ratetide.plans.loading.files import land_and_load
from ratetide.schemas import PRIOR_RANK_COL, RANK_COL, SYMBOL_COL
from ratetide.session import new_work_dir
from ratetide.sources import catalog
from ratetide.sources.exports import export_report, read_export
from ratetide.sources.inputs import read_currency, read_deliveries, read_rates
from ratetide.sources.warehouse import Warehouse, with_null_source


def _generate_database_name() -> str:
    return f"ratetide_{uuid.uuid4().hex}"


def populate_tables(warehouse: Warehouse, data_dir: str) -> None:
    """Insert the currencies and rates from ``data_dir`` that are missing from the warehouse."""
    for table, read_fn in (warehouse.currency, read_currency), (
        warehouse.rates,
        read_rates,
    ):
        source_df = read_fn(warehouse.spark, data_dir)
        table.insert_absent(with_null_source(source_df), keys=source_df)


def deploy_tables_and_views(
    spark: SparkSession,
    data_dir: str,
    report_date: date | None = None,
    root: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Deploy the tables and views, populate the tables, redeploy, and list the catalog's columns.

    The returned row counts show that redeploying neither drops nor duplicates rows. Rows loaded by
    later jobs are visible in the views; SQL inserts into the tables are rejected.
    """
    warehouse = Warehouse.at(spark, root)
    database = database or _generate_database_name()
    catalog.deploy(warehouse, database, report_date)
    populate_tables(warehouse, data_dir)
    catalog.deploy(warehouse, database, report_date)
    return catalog.describe(spark, database)


def report_from_view(
    spark: SparkSession,
    data_dir: str,
    report_date: date = defaults.REPORT_DATE,
    root: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Return the daily report from ``report_view``, querying the existing tables in place."""
    database = database or _generate_database_name()
    catalog.deploy(Warehouse.over(spark, data_dir, root), database, report_date)
    return spark.table(catalog.quote_identifier(database, "report_view"))


def export_from_view(
    warehouse: Warehouse, database: str, report_date: date | None
) -> DataFrame:
    """Attach a deployment, overwrite the export with its ``report_view``, and return the export."""
    spark = warehouse.spark
    catalog.attach(warehouse, database, report_date)
    export_report(
        spark.table(catalog.quote_identifier(database, "report_view")),
        warehouse.report_folder,
    )
    return read_export(spark, warehouse.report_folder)


def reopen_deployment(
    spark: SparkSession,
    data_dir: str,
    report_date: date = defaults.RUN_DATE,
    root: str | None = None,
    raw: str | None = None,
    exports: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Simulate three runs that share only storage: deploy, load files, then query and export.

    The tables, raw zone and exports use independent locations. As separate processes, the runs
    correspond to the ``deploy``, ``daily_run`` and ``export`` commands. Returns each symbol's rate
    count and its rank in both views, as seen by the third run.
    """
    database = database or _generate_database_name()
    root = root or new_work_dir(spark, "warehouse")
    raw = raw or new_work_dir(spark, "raw")
    exports = exports or new_work_dir(spark, "exports")
    populate_tables(initial_warehouse := Warehouse(spark, root), data_dir)
    catalog.deploy(initial_warehouse, database)
    catalog.detach(spark, database)

    land_and_load(Warehouse(spark, root, raw=raw), read_deliveries(spark, data_dir))

    report_df = export_from_view(
        Warehouse(spark, root, exports=exports), database, report_date
    )
    prior_ranks_df = spark.table(
        catalog.quote_identifier(database, "yesterday_report_view")
    )
    return (
        spark.table(catalog.quote_identifier(database, "exchange_rates"))
        .groupBy(SYMBOL_COL)
        .agg(count("*").alias("rate_rows"))
        .join(
            prior_ranks_df.withColumnRenamed(PRIOR_RANK_COL, "yesterday_rank"),
            SYMBOL_COL,
            "left",
        )
        .join(
            report_df.select(SYMBOL_COL, col(RANK_COL).alias("report_rank")),
            SYMBOL_COL,
            "left",
        )
    )
