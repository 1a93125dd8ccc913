"""Helpers for reading inputs, saving intermediate tables and joining results to documents."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    md5,
    transform,
    unhex,
    xxhash64,
)

from ratetide.llm.shipping import ship_library
from ratetide.session import get_shared_dir
from ratetide.sources.files import HadoopFileSystem

Save = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Small row groups limit reader and writer memory for long texts and allow finer file splits.
# Dictionary encoding is off because texts and hashes rarely repeat, so every row group would build
# a dictionary only to discard it.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 << 20),
    "parquet.enable.dictionary": "false",
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and the 0/1 labels ``quality`` and ``toxic`` for a subset of documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Save]:
    """Yield a function that checkpoints DataFrames to the shared directory until the block exits.

    Saving a table truncates its lineage and lets it survive executor loss. Its upstream shuffle
    files are cleaned up immediately, so a job only needs enough disk for its largest step.
    Saving an aggregate also lets adaptive query execution (AQE) split a hot key in a downstream
    join, which it does not do when the aggregation and the join share a stage.
    """
    ship_library(spark)
    shared_dir = get_shared_dir(spark)
    table_ids = itertools.count()
    with HadoopFileSystem(spark, shared_dir).staging(shared_dir) as staging_dir:

        def save(df: DataFrame) -> DataFrame:
            path = f"{staging_dir}/{next(table_ids)}"
            previous_conf = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
            try:
                df.write.options(**_PARQUET_OPTIONS).parquet(path)
            finally:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_conf)
            return spark.read.schema(df.schema).parquet(path)

        yield save


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def text_digest(text: Column) -> Column:
    """Return a 128-bit digest of ``text`` for use as a join or grouping key."""
    return unhex(md5(text))


def document_key() -> Column:
    """Return a composite key of ``doc_id`` and a text hash, to distinguish rows sharing an id."""
    return F.struct(
        col("doc_id").alias("doc_id"), xxhash64(text_or_empty()).alias("version")
    )


def is_blank(text: Column) -> Column:
    """Check if ``text`` is empty or whitespace. The comparison skips the regex for most texts."""
    return (text < "!") & ~text.rlike(r"\S")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda x: body(x))[0]


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, using a generator to evaluate it only once."""
    expanded = docs.select("*", inline(array(struct)))
    new_cols = expanded.columns[len(docs.columns) :]
    return expanded.drop(
        *(docs[name] for name in docs.columns if name.lower() in new_cols)
    )


def join_results(docs: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Left join ``results`` to ``docs``, matching the first column of ``results`` to ``key``.

    Document columns are packed into a struct to avoid name collisions during the join. A regular
    join is used so that adaptive query execution can split skewed keys.
    """
    key_col, *result_cols = results.columns
    packed = docs.select(key.alias(key_col), F.struct("*").alias("document"))
    doc_cols = [
        col("document")[name].alias(name) for name in docs.drop(*result_cols).columns
    ]
    return packed.join(results, key_col, "left").select(*doc_cols, *result_cols)
