"""Register the two stored tables and the two report views in the SQL catalog.

Deployments are recorded in the warehouse, so they persist across processes even when the catalog
does not. A later process can re-register a deployment with ``attach``.
"""

from __future__ import annotations

import logging
import re
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, posexplode

from ratetide.functions.numeric import (
    MOMENTUM_PLACES,
    FLOAT_TOLERANCE,
    max_rounding_adjustment,
)
from ratetide.operators.ranking import BANDS_PER_LOG_UNIT
from ratetide.operators.report import REPORT_SIZE
from ratetide.schemas import MAX_NAME_LENGTH, MAX_SYMBOL_LENGTH, RATE_TYPE
from ratetide.sources.warehouse import CATALOG_MARKER, Warehouse

TABLES = {
    "currency": f"""
        currency_symbol VARCHAR({MAX_SYMBOL_LENGTH}) NOT NULL,
        currency_name VARCHAR({MAX_NAME_LENGTH})""",
    "exchange_rates": f"""
        currency_symbol VARCHAR({MAX_SYMBOL_LENGTH}) NOT NULL,
        rate_date DATE NOT NULL,
        exchange_rate {RATE_TYPE} NOT NULL""",
}

# Persistent views must be defined in SQL. This mirrors the mean streak gain in operators.totals.
_MEAN_SQL = """
    sum(CAST(exchange_rate - greatest(prev_rate, start_rate) AS DOUBLE)
        / CAST(start_rate AS DOUBLE) * 100) / count_if(exchange_rate = start_rate)"""
_ROUNDING_EPSILON_SQL = f"{max_rounding_adjustment(MOMENTUM_PLACES)}D"
_MEAN_CHANGE_SQL = f"""
    SELECT currency_symbol,
           round({_MEAN_SQL} + greatest(-{_ROUNDING_EPSILON_SQL}, least({_MEAN_SQL} * {FLOAT_TOLERANCE}D, {_ROUNDING_EPSILON_SQL})),
                 {MOMENTUM_PLACES}) AS mean_change
    FROM (
        SELECT *, last(IF(exchange_rate > prev_rate AND NOT prev_rose, exchange_rate, NULL), true)
                  OVER (PARTITION BY currency_symbol ORDER BY rate_date
                        ROWS UNBOUNDED PRECEDING) AS start_rate
        FROM (
            SELECT *, lag(exchange_rate) OVER days AS prev_rate,
                   coalesce(lag(exchange_rate) OVER days > lag(exchange_rate, 2) OVER days, false)
                       AS prev_rose
            FROM {{rates}}
            WINDOW days AS (PARTITION BY currency_symbol ORDER BY rate_date)))
    WHERE exchange_rate > prev_rate AND start_rate <> 0
    GROUP BY currency_symbol"""

# Rank using value buckets, as in operators.ranking. A view cannot checkpoint, so the three reads
# of ``changes`` rely on exchange reuse instead. That requires identical plans below the shuffle;
# the two coalesce calls stop the joins from pushing down different null filters.
_PRIOR_DAY_VIEW_SQL = f"""
    WITH changes AS (
        SELECT /*+ REPARTITION(currency_symbol, mean_change) */
               currency_symbol, coalesce(mean_change, 0) AS mean_change
        FROM ({{mean_change}})),
    tied AS (
        SELECT coalesce(floor(sign(mean_change) * log1p(abs(mean_change)) * {BANDS_PER_LOG_UNIT}),
                        0) AS band,
               mean_change, count(*) AS symbols
        FROM changes GROUP BY ALL),
    far AS (
        SELECT band, sum(sum(symbols)) OVER (ORDER BY band DESC) - sum(symbols) AS ahead
        FROM tied GROUP BY band),
    near AS (
        SELECT band, mean_change,
               sum(symbols) OVER (PARTITION BY band ORDER BY mean_change DESC) - symbols AS ahead
        FROM tied)
    SELECT currency_symbol, far.ahead + near.ahead + 1 AS yesterday_avg_cons_perc_change_rank
    FROM near JOIN far USING (band) JOIN changes USING (mean_change)"""

_REPORT_VIEW_SQL = f"""
    SELECT {{report_date}} AS report_date, currency_symbol, mean_change AS avg_cons_perc_change,
           CAST(place AS BIGINT) AS avg_cons_perc_change_rank, yesterday_avg_cons_perc_change_rank
    FROM (SELECT *, rank() OVER (ORDER BY mean_change DESC) AS place FROM ({{mean_change}}))
    LEFT JOIN {{prior_day_view}} USING (currency_symbol)
    WHERE place <= {REPORT_SIZE}
    ORDER BY avg_cons_perc_change_rank"""

VIEWS = ("yesterday_report_view", "report_view")

logger = logging.getLogger(__name__)


def quote_identifier(database: str, *name_parts: str) -> str:
    """Return the backtick-quoted identifier of a database, or of a table or view in it."""
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(
            f"{database!r} is no database name of letters, digits and underscores"
        )
    return ".".join(f"`{part}`" for part in (database, *name_parts))


def deploy(
    warehouse: Warehouse, database: str, report_date: date | None = None
) -> None:
    """Create missing catalog objects and update the views. Redeploying does not modify data.

    Subsequent warehouse writes are visible in the database, whose tables reject SQL inserts.
    If ``report_date`` is omitted, the views use the current date at query time.
    """
    _register_tables_and_views(warehouse, database, report_date)
    is_persistent_catalog = (
        warehouse.spark.conf.get("spark.sql.catalogImplementation") != "in-memory"
    )
    if not (is_persistent_catalog or warehouse.is_deployed(database)):
        logger.warning(
            "this catalog ends with its process; others must attach %s", database
        )
    warehouse.record_deployment(database, deployed=True)


def attach(
    warehouse: Warehouse, database: str, report_date: date | None = None
) -> None:
    """Register an existing deployment, with its current data, in this session's catalog.

    No data is copied or modified. Call again to pick up later writes from other processes.
    """
    if not warehouse.is_deployed(database):
        raise LookupError(f"{warehouse.root} has no deployment named {database}")
    _register_tables_and_views(warehouse, database, report_date)


def _register_tables_and_views(
    warehouse: Warehouse, database: str, report_date: date | None
) -> None:
    spark = warehouse.spark
    database_dir = f"{warehouse.database_folder}/{database}"
    create_database_sql = (
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION ?"
    )
    spark.sql(create_database_sql, [warehouse.files.qualified(database_dir)])
    for table in (warehouse.currency, warehouse.rates):
        table_name = quote_identifier(database, table.name)
        location = warehouse.sql_location(table)
        if warehouse.owns(table_name):
            spark.sql(f"ALTER TABLE {table_name} SET LOCATION ?", [location])
        elif spark.catalog.tableExists(table_name):
            raise ValueError(
                f"{table_name} exists, but was not deployed from {warehouse.root}"
            )
        else:
            spark.sql(
                f"CREATE TABLE {table_name} ({TABLES[table.name]}) USING parquet "
                "OPTIONS (recursiveFileLookup 'true') LOCATION ? COMMENT ?",
                [location, warehouse.catalog_comment],
            )

    report_date_sql = f"DATE '{report_date}'" if report_date else "current_date()"
    rates_table = quote_identifier(database, warehouse.rates.name)
    prior_day_view, report_view = (quote_identifier(database, view) for view in VIEWS)
    prior_mean_change_sql = _MEAN_CHANGE_SQL.format(
        rates=f"{rates_table} WHERE rate_date < {report_date_sql}"
    )
    prior_day_sql = _PRIOR_DAY_VIEW_SQL.format(mean_change=prior_mean_change_sql)
    report_sql = _REPORT_VIEW_SQL.format(
        report_date=report_date_sql,
        mean_change=_MEAN_CHANGE_SQL.format(rates=rates_table),
        prior_day_view=prior_day_view,
    )
    spark.sql(f"CREATE OR REPLACE VIEW {prior_day_view} AS {prior_day_sql}")
    spark.sql(f"CREATE OR REPLACE VIEW {report_view} AS {report_sql}")


def rollback(warehouse: Warehouse, database: str) -> None:
    """Remove a deployment so that no process can attach it. Data files are retained."""
    detach(warehouse.spark, database)
    warehouse.record_deployment(database, deployed=False)


def detach(spark: SparkSession, database: str) -> None:
    """Drop the views, then the tables, from this session's catalog if they exist."""
    if not spark.catalog.databaseExists(quote_identifier(database)):
        return
    tables = [quote_identifier(database, table) for table in reversed(TABLES)]
    for table in filter(spark.catalog.tableExists, tables):
        if not (spark.catalog.getTable(table).description or "").startswith(
            CATALOG_MARKER
        ):
            raise ValueError(f"{table} was not deployed from a warehouse")
    for view in reversed(VIEWS):
        spark.sql(f"DROP VIEW IF EXISTS {quote_identifier(database, view)}")
    for table in tables:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def _describe_relation(relation_df: DataFrame, name: str, is_view: bool) -> DataFrame:
    if is_view:
        row_count_df = relation_df.sparkSession.range(1).select(
            lit(None).cast("bigint").alias("row_count")
        )
    else:
        row_count_df = relation_df.agg(count("*").alias("row_count"))
    columns = posexplode(lit(relation_df.columns)).alias("offset", "column_name")
    return row_count_df.select("row_count", columns).select(
        lit(name).alias("object_name"),
        "column_name",
        lit("view" if is_view else "table").alias("object_kind"),
        (col("offset") + 1).alias("column_position"),
        "row_count",
    )


def describe(spark: SparkSession, database: str) -> DataFrame:
    """Return one row per column of each table and view in the database, with table row counts."""
    metadata_dfs = []
    for entry in spark.catalog.listTables(quote_identifier(database)):
        if not entry.isTemporary:
            relation_df = spark.table(quote_identifier(database, entry.name))
            metadata_dfs.append(
                _describe_relation(relation_df, entry.name, entry.tableType == "VIEW")
            )
    return reduce(DataFrame.unionByName, metadata_dfs)
