"""Warehouse layout: tables, raw zone and exports, all under one root directory by default."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from enum import StrEnum
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from ratetide import schemas
from ratetide.functions.calendar import month_number, month_numbers
from ratetide.operators.totals import METRICS_SCHEMA, MONTH, MONTH_TOTALS_SCHEMA
from ratetide.schemas import DATE_COL, RATE_KEY, SYMBOL_COL
from ratetide.session import new_work_dir
from ratetide.sources.files import HadoopFileSystem, build_glob
from ratetide.sources.raw_zone import RawZone
from ratetide.sources.table import Partitioning, Table

# Prefix of the comment on every deployed SQL table.
CATALOG_MARKER = "Kept by ratetide in "

SOURCE_COLUMNS = ("source_id", "source_kind")
_SOURCE_SCHEMA = "source_id bigint, source_kind string"
_MAX_ORPHANS_SHOWN = 5

logger = logging.getLogger(__name__)


class ConstraintError(ValueError):
    """The write would violate a table constraint; no rows were committed."""


class SourceKind(StrEnum):
    """A stored row's ``source_kind``, which identifies what its ``source_id`` refers to."""

    RECORD = "record"
    FILE = "file"
    QUOTE = "quote"
    CORRECTING_QUOTE = "correcting_quote"
    NAMING_RECORD = "naming_record"

    def stamp(self, df: DataFrame) -> DataFrame:
        return df.withColumn("source_kind", lit(self.value))

    def ids(self) -> Column:
        """Return ``source_id`` for rows of this kind and null otherwise."""
        return when(col("source_kind") == self.value, col("source_id"))

    def shown_as(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the lineage columns with a column ``name`` holding this kind's ``ids``."""
        return df.withColumn(name, self.ids()).drop(*SOURCE_COLUMNS)


def with_null_source(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(SOURCE_COLUMNS, lit(None)))


class Warehouse:
    """Provides access to all data persisted by the jobs.

    Only the tables need atomic directory renames, so the raw zone and exports can be stored
    elsewhere, such as in an object store. Rows in ``currency`` and ``rates`` record their lineage
    (see ``SourceKind``); it is null for the rows used to seed the warehouse.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        raw: str | None = None,
        exports: str | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = HadoopFileSystem(spark, self.root)
        self.raw_folder = (raw or f"{self.root}/raw").rstrip("/")
        exports = (exports or f"{self.root}/exports").rstrip("/")
        self.report_folder = f"{exports}/daily_report"
        self.dated_reports_folder = f"{exports}/reports_by_date"
        self.model_folder = f"{self.root}/models"
        self.database_folder = f"{self.root}/databases"

    @classmethod
    def at(
        cls, spark: SparkSession, root: str | None = None, **places: str | None
    ) -> Warehouse:
        """Open the warehouse at ``root``, or create one in the shared work directory."""
        if root is None:
            root = new_work_dir(spark, "warehouse")
            logger.info(
                "no root was given, so this run writes to the new warehouse %s", root
            )
        return cls(spark, root, **places)

    @classmethod
    def over(
        cls,
        spark: SparkSession,
        data_dir: str,
        root: str | None = None,
        **places: str | None,
    ) -> Warehouse:
        """Like ``at``, but seed a new warehouse from the tables in ``data_dir``, if any.

        Plain Parquet tables are read in place; tables from another warehouse are copied.
        """
        warehouse = cls.at(spark, root, **places)
        seed = cls(spark, data_dir)
        if seed.root != warehouse.root and not seed.files.exists(data_dir):
            raise FileNotFoundError(data_dir)
        for target, source in (warehouse.currency, seed.currency), (
            warehouse.rates,
            seed.rates,
        ):
            if not target.is_new():
                continue
            if not source.is_new():
                target.append(with_null_source(source.read()))
            elif seed.files.exists(parquet_path := f"{data_dir}/{target.name}.parquet"):
                target.adopt(parquet_path)
        return warehouse

    def table(self, name: str, schema: str, key: Sequence[str], **options) -> Table:
        return Table(self.spark, f"{self.root}/tables/{name}", schema, key, **options)

    @property
    def catalog_comment(self) -> str:
        return CATALOG_MARKER + self.files.qualified(self.root)

    def owns(self, sql_table: str) -> bool:
        """Return whether a SQL table exists and was deployed from this warehouse."""
        if not self.spark.catalog.tableExists(sql_table):
            return False
        return (
            self.spark.catalog.getTable(sql_table).description == self.catalog_comment
        )

    def is_deployed(self, database: str) -> bool:
        """Return whether the tables are currently deployed to ``database`` by any process."""
        latest = self.files.latest_version(f"{self.database_folder}/{database}")
        return latest is not None and self.files.exists(f"{latest}/deployed")

    def record_deployment(self, database: str, deployed: bool) -> None:
        if deployed != self.is_deployed(database):
            with self.files.staging(
                folder := f"{self.database_folder}/{database}"
            ) as staging_dir:
                self.files.write_text(
                    f"{staging_dir}/{'deployed' if deployed else 'rolled_back'}", ""
                )
                self.files.publish_version(staging_dir, folder)

    def sql_location(self, table: Table) -> str:
        """Return a glob that gives SQL read-only access to the current rows of ``table``.

        A SQL insert would bypass the commit log and be lost. Spark rejects inserts into tables
        with multiple paths, so two empty directories are included to guarantee multiple matches.
        """
        empty_dirs = [
            self.files.qualified(f"{table.path}/read-only-{i}") for i in (1, 2)
        ]
        for folder in empty_dirs:
            self.files.make_folder(folder)
        return build_glob([*empty_dirs, *table.plain_folders()])

    def refresh_catalog(self, table: Table) -> None:
        """Keep a deployed table readable from SQL and update its session catalog location."""
        for database in filter(
            self.is_deployed, self.files.names(self.database_folder)
        ):
            name = f"`{database}`.`{table.name}`"
            location = self.sql_location(table)
            if self.owns(name):
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION ?", [location])

    @cached_property
    def currency(self) -> Table:
        schema = f"{schemas.CURRENCY_SCHEMA}, {_SOURCE_SCHEMA}"
        return self.table(
            "currency", schema, [SYMBOL_COL], on_change=self.refresh_catalog
        )

    @cached_property
    def rates(self) -> Table:
        """Daily exchange rates, partitioned by month and sorted by date and symbol."""
        return self.table(
            "exchange_rates",
            f"{schemas.EXCHANGE_RATES_SCHEMA}, {_SOURCE_SCHEMA}",
            RATE_KEY,
            grows_along=DATE_COL,
            partitioning=Partitioning("rate_month", month_number),
            on_change=self.refresh_catalog,
        )

    def rates_between(self, start_date: date, end_date: date = date.max) -> DataFrame:
        """Read rates in the inclusive date range, scanning only the matching month partitions."""
        rates_df = self.rates.read(month_numbers(start_date, end_date))
        return rates_df.where(
            f"{DATE_COL} BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
        )

    @cached_property
    def month_totals(self) -> Table:
        """Month-end running totals per symbol, used as replay points for late-arriving data."""
        return self.table("month_totals", MONTH_TOTALS_SCHEMA, [SYMBOL_COL, MONTH])

    @cached_property
    def metrics(self) -> Table:
        """Momentum, behavior and cluster metrics per symbol, with their underlying sums."""
        return self.table("metrics", METRICS_SCHEMA, [SYMBOL_COL])

    @cached_property
    def feed_quarantine(self) -> Table:
        schema = (
            "row_id bigint, delivery_id bigint, reason string, outcome string, "
            + schemas.RECORD_FIELDS_SCHEMA
        )
        return self.table(
            "feed_quarantine", schema, ["row_id"], grows_along="row_id", sparse=True
        )

    @cached_property
    def file_quarantine(self) -> Table:
        schema = (
            "file_id bigint, line_no bigint, reason string, outcome string, line string"
        )
        key = ["file_id", "line_no"]
        return self.table(
            "file_quarantine", schema, key, grows_along="file_id", sparse=True
        )

    @cached_property
    def quote_quarantine(self) -> Table:
        schema = f"{schemas.INCOMING_RATES_SCHEMA}, reason string"
        return self.table(
            "quote_quarantine", schema, ["quote_id"], grows_along="quote_id"
        )

    @cached_property
    def skipped_files(self) -> Table:
        """CSV files skipped because their header is missing a required column."""
        schema = "file_id bigint, file_name string, missing_columns string"
        return self.table("skipped_files", schema, ["file_id"], sparse=True)

    @cached_property
    def loaded_files(self) -> Table:
        """Deliveries whose rates are already committed, so daily runs can skip parsing them."""
        return self.table("loaded_files", "file_id bigint", ["file_id"], sparse=True)

    @cached_property
    def raw_zone(self) -> RawZone:
        schema = "file_id bigint, file_name string, stored_name string"
        return RawZone(
            self.spark, self.raw_folder, self.table("deliveries", schema, ["file_id"])
        )

    def require_known_symbols(self, rates: DataFrame) -> None:
        """Enforce the foreign key: raise if any rate's symbol is missing from ``currency``."""
        orphans = (
            rates.select(SYMBOL_COL)
            .distinct()
            .join(self.currency.read(), SYMBOL_COL, "left_anti")
        )
        if examples := [row[SYMBOL_COL] for row in orphans.take(_MAX_ORPHANS_SHOWN)]:
            raise ConstraintError(
                f"rates of symbols that are not in currency, such as {examples}"
            )
