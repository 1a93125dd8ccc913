"""Versioned storage for trained models, so retraining never interferes with scoring."""

from __future__ import annotations

from typing import Generic, TypeVar

from pyspark.sql import SparkSession

from ratetide.sources.files import HadoopFileSystem

Model = TypeVar("Model")


class ModelStore(Generic[Model]):
    """Stores Spark ML models of type ``kind`` under ``<folder>/version=<n>``."""

    def __init__(self, spark: SparkSession, folder: str, kind: type[Model]):
        self.folder = folder
        self.kind = kind
        self._files = HadoopFileSystem(spark, folder)

    def save(self, model: Model) -> None:
        with self._files.staging(self.folder) as staging_dir:
            model.save(f"{staging_dir}/model")
            self._files.publish_version(f"{staging_dir}/model", self.folder)

    def latest(self) -> Model:
        if not (path := self._files.latest_version(self.folder)):
            raise LookupError(f"no model has been trained into {self.folder}")
        return self.kind.load(path)
