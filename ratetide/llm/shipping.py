"""Distribute the library to executors that do not have it installed."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import ratetide
from ratetide.session import new_work_dir
from ratetide.sources.files import HadoopFileSystem

_ARCHIVE = "ratetide-sources.zip"
_SHIP_LOCK = threading.Lock()


def _zip_package(package_dir: Path) -> bytes:
    with zipfile.ZipFile(buffer := io.BytesIO(), "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()


def ship_library(spark: SparkSession) -> None:
    """Ship the package sources to all executors once, unless imported from an archive."""
    package_dir = Path(ratetide.__file__).parent
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if package_dir.is_dir() and not any(
            name.endswith(_ARCHIVE) for name in sc.listFiles
        ):
            path = f"{new_work_dir(spark, 'library')}/{_ARCHIVE}"
            fs = HadoopFileSystem(spark, path)
            fs.write_bytes(path, _zip_package(package_dir))
            sc.addPyFile(fs.uri(path))
