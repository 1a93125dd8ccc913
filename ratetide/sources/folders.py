"""List the plain files in a directory, and read files of any name and size in splits."""

from __future__ import annotations

import fnmatch
import io
import logging
import re
import string
import sys
from collections.abc import Callable, Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    lit,
    row_number,
    sequence,
    shiftleft,
    shiftright,
)

from ratetide.session import materialize, get_shuffle_partitions
from ratetide.sources.files import HadoopFileSystem

# Pickle this module's functions by value, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RecordBatches = Iterator[pa.RecordBatch]

SPLIT_BYTES = 8 * 2**20

# Number of low bits in a file ID that distinguish files modified in the same millisecond.
_POSITION_BITS = 20

logger = logging.getLogger(__name__)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to an Arrow file system and path, mapping Hadoop's s3a scheme to s3."""
    return fs.FileSystem.from_uri(
        quote(re.sub(r"^s3a:", "s3:", uri), safe=string.punctuation)
    )


def spread(files_df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a file listing, so its small size does not limit parallelism when reading large files."""
    return files_df.repartition(
        get_shuffle_partitions(files_df.sparkSession), "file_id", *partition_cols
    )


def list_files(
    directory: str, landed_df: DataFrame, exclude_pattern: str | None = None
) -> DataFrame:
    """List the ``file_id`` and ``file_name`` of each file in a directory, without reading contents.

    IDs are ordered by modification time. On ties, files in ``landed_df`` keep their IDs and the
    rest follow in name order. A rewritten file counts as a new delivery and gets a new ID. Names
    matching ``exclude_pattern``, such as ``*.part`` for partial uploads, are logged and skipped.
    """
    spark = landed_df.sparkSession
    filesystem, path = resolve_filesystem(
        HadoopFileSystem(spark, directory).uri(directory)
    )
    entries = filesystem.get_file_info(fs.FileSelector(path))
    mtime_by_name = {
        entry.base_name: entry.mtime_ns // 10**6 for entry in entries if entry.is_file
    }
    for name in (
        fnmatch.filter(mtime_by_name, exclude_pattern) if exclude_pattern else []
    ):
        logger.info("holding back %s/%s", directory, name)
        del mtime_by_name[name]
    files_df = spark.createDataFrame(
        pa.table(
            {
                "file_name": pa.array(mtime_by_name.keys(), pa.string()),
                "written": pa.array(mtime_by_name.values(), pa.int64()),
            }
        )
    )
    known_files_df = landed_df.select(
        "file_id", "file_name", shiftright("file_id", _POSITION_BITS)
    )
    mtime_window = Window.partitionBy("written").orderBy(
        asc_nulls_last("file_id"), "file_name"
    )
    file_id = shiftleft("written", _POSITION_BITS) + row_number().over(mtime_window)
    return materialize(
        files_df.withColumn("is_listed", lit(True))
        .join(
            known_files_df.toDF("file_id", "file_name", "written"),
            ["file_name", "written"],
            "full",
        )
        .withColumn("file_id", file_id)
        .where("is_listed")
        .select("file_id", "file_name")
    )


def _read_size_and_first_line(file: pa.NativeFile, _: dict) -> dict:
    return {
        "size": file.size(),
        "first_line": io.BufferedReader(file).readline().rstrip(b"\n"),
    }


def _count_newlines(file: pa.NativeFile, split: dict) -> dict:
    is_last_split = split["stop"] >= split["size"]
    data = (
        b""
        if is_last_split
        else file.read_at(split["stop"] - split["start"], split["start"])
    )
    return {"line_ends": data.count(b"\n")}


def _read_split_text(file: pa.NativeFile, split: dict) -> dict:
    """Read the line after each newline in a split. The last line extends past the split boundary."""
    file.seek(split["start"])
    _, newline, text = file.read(split["stop"] - split["start"]).partition(b"\n")
    return {"text": text + io.BufferedReader(file).readline() if newline else b""}


def _read_file_batches(
    uri: str, read: Callable[[pa.NativeFile, dict], dict], batches: RecordBatches
) -> RecordBatches:
    """Append the columns that ``read`` returns for each row's file, yielding batches of a few megabytes."""
    filesystem, directory = resolve_filesystem(uri)
    for batch in batches:
        results, buffered_bytes = [], 0
        for rows_read, row in enumerate(batch.to_pylist(), 1):
            with filesystem.open_input_file(
                f"{directory}/{row['stored_name']}"
            ) as file:
                results.append(read(file, row))
            buffered_bytes += sum(
                len(value) for value in results[-1].values() if isinstance(value, bytes)
            )
            if buffered_bytes >= SPLIT_BYTES or rows_read == batch.num_rows:
                input_slice = batch[rows_read - len(results) : rows_read]
                result_batch = pa.RecordBatch.from_pylist(results)
                column_names = input_slice.column_names + result_batch.column_names
                yield pa.record_batch(
                    input_slice.columns + result_batch.columns, column_names
                )
                results, buffered_bytes = [], 0


def _with_file_columns(
    df: DataFrame, directory: str, read: Callable, columns_ddl: str
) -> DataFrame:
    read_batches = partial(
        _read_file_batches,
        HadoopFileSystem(df.sparkSession, directory).uri(directory),
        read,
    )
    return df.mapInArrow(
        read_batches, f"{df.schema.toNullable().toDDL()}, {columns_ddl}"
    )


def with_first_lines(files_df: DataFrame, directory: str) -> DataFrame:
    """Add the ``size`` and the binary ``first_line`` of each ``stored_name`` in ``directory``."""
    return _with_file_columns(
        spread(files_df),
        directory,
        _read_size_and_first_line,
        "size bigint, first_line binary",
    )


def read_splits(
    files_df: DataFrame, directory: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Return one row per split of each non-empty file, with its ``text`` and ``first_line_no``.

    Every line after a file's first appears in exactly one split. Boundaries depend only on ``size``
    and ``split_bytes``, so they are deterministic across reruns and executor counts.
    """
    start_offsets = explode(sequence(lit(0), col("size") - 1, lit(split_bytes)))
    splits_df = files_df.withColumn("start", start_offsets).withColumn(
        "stop", col("start") + split_bytes
    )
    newline_counts_df = _with_file_columns(
        spread(splits_df, "start"), directory, _count_newlines, "line_ends bigint"
    )
    cumulative_newlines = F.sum("line_ends").over(
        Window.partitionBy("file_id").orderBy("start")
    )
    numbered_splits_df = newline_counts_df.withColumn(
        "first_line_no", cumulative_newlines - col("line_ends") + 2
    )
    return _with_file_columns(
        spread(numbered_splits_df, "start"), directory, _read_split_text, "text binary"
    )
