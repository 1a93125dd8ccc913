"""A Parquet snapshot table whose date partitions are written and replaced independently."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratetide.functions.calendar import date_range
from ratetide.sources.files import HadoopFileSystem


class SnapshotTable:
    """Snapshots stored as ``<table>/<date column>=<date>/version=<n>``; reads use the latest.

    Unlike a partition overwrite, this never leaves a date temporarily missing, and it also
    replaces dates that no longer have any rows.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, date_column: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.date_column = date_column
        self._files = HadoopFileSystem(spark, path)

    def replace(self, df: DataFrame, start_date: date, end_date: date) -> None:
        """Replace the snapshots in the date range with ``df``, leaving other dates unchanged."""
        with self._files.staging(self.path) as staging_dir:
            rebalanced = df.hint("rebalance", self.date_column)
            rebalanced.write.partitionBy(self.date_column).parquet(staging_dir)
            for day in date_range(start_date, end_date):
                snapshot_dir = f"{staging_dir}/{self.date_column}={day}"
                self._files.make_folder(snapshot_dir)
                self._files.publish_version(snapshot_dir, self._folder(day))

    def read(self, start_date: date, end_date: date) -> DataFrame:
        """Read the snapshots in the date range, raising ``LookupError`` if any are missing."""
        days = date_range(start_date, end_date)
        latest_paths = [self._files.latest_version(self._folder(day)) for day in days]
        if None in latest_paths:
            raise LookupError(
                f"{self.path} has no snapshot of {days[latest_paths.index(None)]}"
            )
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        df = reader.parquet(*latest_paths).drop("version")
        return df.select(self.date_column, *df.drop(self.date_column).columns)

    def has(self, day: date) -> bool:
        return self._files.latest_version(self._folder(day)) is not None

    def _folder(self, day: date) -> str:
        return f"{self.path}/{self.date_column}={day}"
