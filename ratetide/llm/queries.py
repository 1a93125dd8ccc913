"""Queries that run each operator with production settings on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    octet_length,
    sha2,
    size,
    xxhash64,
)

from ratetide.llm.domains import DomainClassifier
from ratetide.llm.embeddings import link_embeddings
from ratetide.llm.lines import remove_similar_lines
from ratetide.llm.mixing import with_mixing_rates
from ratetide.llm.near_duplicates import mark_near_duplicates
from ratetide.llm.packing import pack_documents
from ratetide.llm.prefix_counts import with_token_steps, longest_prefix_within_budget
from ratetide.llm.repeats import remove_repeats
from ratetide.llm.tables import (
    read_documents,
    read_embeddings,
    read_labels,
    text_or_empty,
)
from ratetide.llm.token_files import read_token_files, write_token_files
from ratetide.llm.toxicity import is_holdout, train_toxicity, with_toxicity
from ratetide.session import materialize, new_work_dir


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept after deduplication."""
    marked_df = mark_near_duplicates(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return marked_df.select("doc_id", "group_id", "group_size", "kept")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and return removal statistics per document."""
    n_bytes = octet_length(text_or_empty()).cast("long")
    return remove_repeats(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with near duplicates of earlier lines in the corpus removed."""
    cleaned_df = remove_similar_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return cleaned_df.select(
        "doc_id", "n_lines", size("removed_lines").alias("n_removed"), "text"
    )


def train_language_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000
) -> DomainClassifier:
    """Train a domain classifier to predict ``lang`` on up to ``max_examples`` labelled documents."""
    sampled_ids_df = (
        labels.select("doc_id").orderBy(xxhash64("doc_id")).limit(max_examples)
    )
    examples_df = docs.join(broadcast(sampled_ids_df), "doc_id", "left_semi")
    return DomainClassifier.fit(
        materialize(examples_df.select("text", col("lang").alias("domain")))
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document sampling rates, weighting sources and languages by the square root of size."""
    docs = read_documents(spark, data_dir)
    classifier = train_language_classifier(docs, read_labels(spark, data_dir))
    return with_mixing_rates(docs.select("doc_id", "source", "text"), classifier).drop(
        "text"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine threshold 0.9, component and representative flag."""
    linked_df = link_embeddings(
        read_embeddings(spark, data_dir).select("vec_id", "embedding")
    )
    return linked_df.drop("embedding")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it is in the holdout set."""
    docs = read_documents(spark, data_dir)
    scored_df = with_toxicity(docs, train_toxicity(docs, read_labels(spark, data_dir)))
    held_out = is_holdout(col("doc_id")).alias("held_out")
    return scored_df.select("doc_id", held_out, "score", "predicted")


def length_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length bucket, batch and slot for each sequence of up to 2,048 tokens."""
    return pack_documents(read_documents(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str, limit: int = 1024) -> DataFrame:
    """Return each document's token count, whether it exceeds ``limit`` and how much text fits."""
    counts_df = with_token_steps(read_documents(spark, data_dir)).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        longest_prefix_within_budget(col("token_steps"), limit).alias("budget"),
    )
    over_limit = (col("budget.n_tokens") > limit).alias("over_limit")
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "budget.n_tokens",
        over_limit,
        "budget.fit_chars",
        "budget.fit_tokens",
    )


def token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, end_id: int = 2
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum.

    ``output_dir`` defaults to a new subdirectory of the shared working directory.
    """
    output_dir = output_dir or new_work_dir(spark, "tokens")
    write_token_files(read_documents(spark, data_dir), output_dir, end_id)
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
