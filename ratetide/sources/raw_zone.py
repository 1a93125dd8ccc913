"""The raw zone, which stores an exact copy of each delivered file under its original name.

Executors read and write the files, and a log table tracks deliveries to avoid listing a directory
that may hold millions of files. Spark's built-in file sources are unsuitable because they skip
empty files and names starting with ``_`` or ``.``, and automatically decompress ``.gz`` files.
"""

from __future__ import annotations

import hashlib
import shutil
import sys
import uuid
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, octet_length, sha2, when

from ratetide.session import broadcast_if_small, materialize
from ratetide.sources.files import HadoopFileSystem
from ratetide.sources.folders import RecordBatches, resolve_filesystem, spread
from ratetide.sources.table import Table

# Pickle this module's functions by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_NAME_BYTES = 255


def stored_name(file_name: Column) -> Column:
    """Return the file's name in the raw zone, preserving the original if it is valid.

    Invalid names, and names that already look hashed, become ``%`` followed by their SHA-256.
    """
    is_valid = (
        file_name.rlike(r"\A(?!%[0-9a-f]{64}\z)[^/\x00]+\z")
        & ~file_name.isin(".", "..")
        & (octet_length(file_name) <= _MAX_NAME_BYTES)
    )
    return when(is_valid, file_name).otherwise(concat(lit("%"), sha2(file_name, 256)))


def _write_files(
    uri: str, inbox_uri: str | None, batches: RecordBatches
) -> RecordBatches:
    """Write each file to a unique temporary path and rename it, so retries are idempotent."""
    fs, folder = resolve_filesystem(uri)
    for batch in batches:
        for i, name in enumerate(batch["stored_name"].to_pylist()):
            temp_path = f"{folder}/%partial-{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path, compression=None) as target:
                if inbox_uri is None:
                    target.write(batch["content"][i].as_buffer())
                else:
                    inbox_fs, inbox = resolve_filesystem(inbox_uri)
                    path = f"{inbox}/{batch['file_name'][i].as_py()}"
                    with inbox_fs.open_input_stream(path, compression=None) as source:
                        shutil.copyfileobj(source, target)
            fs.move(temp_path, f"{folder}/{name}")
        yield batch.select(["file_id"])


def _digest_files(uri: str, batches: RecordBatches) -> RecordBatches:
    fs, folder = resolve_filesystem(uri)
    for batch in batches:
        sizes, digests = [], []
        for name in batch["stored_name"].to_pylist():
            with fs.open_input_file(f"{folder}/{name}") as file:
                sizes.append(file.size())
                digests.append(hashlib.file_digest(file, "sha256").hexdigest())
        batch_with_sizes = batch.append_column(
            "byte_count", pa.array(sizes, pa.int64())
        )
        yield batch_with_sizes.append_column("sha256", pa.array(digests, pa.string()))


class RawZone:
    """A directory of delivered files. Later deliveries overwrite earlier ones of the same name."""

    def __init__(self, spark: SparkSession, folder: str, log: Table):
        self.spark = spark
        self.folder = folder
        self.log = log
        self._files = HadoopFileSystem(spark, folder)
        self._uri = self._files.uri(folder)

    def land(self, deliveries: DataFrame, inbox: str | None = None) -> None:
        """Write new deliveries to the raw zone, skipping those already logged.

        Each row needs ``file_id`` and ``file_name``, plus ``content`` unless ``inbox`` is given.
        A delivery is logged with its ``stored_name`` only after its file is written, so an
        interrupted run is safe to retry.
        """
        name = stored_name(col("file_name")).alias("stored_name")
        new_files = materialize(
            self.log.absent(deliveries.select("file_id", "file_name", name))
        )
        self._files.make_folder(self.folder)
        if new_files.isEmpty():
            return
        latest = (
            new_files.unionByName(self.log.read())
            .groupBy("file_name")
            .agg(F.max("file_id").alias("file_id"))
            .join(new_files, "file_id", "left_semi")
        )
        pending = deliveries.join(
            broadcast_if_small(latest, new_files), "file_id", "left_semi"
        )
        if inbox:
            to_write = spread(pending.select("file_id", "file_name", name))
        else:
            to_write = pending.select("file_id", name, col("content").cast("binary"))
        inbox_uri = HadoopFileSystem(self.spark, inbox).uri(inbox) if inbox else None
        written = to_write.mapInArrow(
            partial(_write_files, self._uri, inbox_uri), "file_id bigint"
        )
        written.write.format("noop").mode("append").save()
        self.log.append(new_files)

    def listing(self) -> DataFrame:
        """Return each file's ``file_name``, ``stored_name``, ``file_id`` and ``deliveries``."""
        by_name = self.log.read().groupBy("file_name", "stored_name")
        return by_name.agg(
            F.max("file_id").alias("file_id"), count("*").alias("deliveries")
        )

    def describe(self) -> DataFrame:
        """Return ``listing`` with ``byte_count`` and ``sha256`` computed from the stored files."""
        files_df = spread(self.listing())
        schema = f"{files_df.schema.toDDL()}, byte_count bigint, sha256 string"
        return files_df.mapInArrow(partial(_digest_files, self._uri), schema)
