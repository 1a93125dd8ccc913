"""Five-stage pipeline that turns raw documents into training batches.

Each stage consumes the output of the previous one. All but the last return the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, size

from ratetide.llm.lines import remove_similar_lines
from ratetide.llm.mixing import sample_mixture, with_mixing_rates
from ratetide.llm.near_duplicates import mark_near_duplicates
from ratetide.llm.packing import pack_documents
from ratetide.llm.queries import train_language_classifier
from ratetide.llm.tables import is_blank, read_documents, read_labels, workspace
from ratetide.llm.toxicity import train_toxicity, with_toxicity
from ratetide.session import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop all documents predicted toxic."""
    scored_df = with_toxicity(docs, train_toxicity(docs, read_labels(spark, sf_dir)))
    return scored_df.where(col("predicted") == 0).select(COLUMNS)


def drop_similar_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines and drop any document left blank as a result."""
    cleaned_df = remove_similar_lines(docs.select(COLUMNS))
    became_blank = (size("removed_lines") > 0) & is_blank(col("text"))
    recounted_df = cleaned_df.withColumn("n_chars", char_length("text").cast("long"))
    return recounted_df.where(~became_blank).select(COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group and drop exact duplicate rows."""
    retained_df = mark_near_duplicates(docs.select(COLUMNS)).where("kept")
    # Single-row groups have no duplicates, so they can skip the deduplication shuffle.
    is_singleton = col("group_size") == 1
    deduplicated_df = (
        retained_df.where(~is_singleton).select(COLUMNS).dropDuplicates(["text"])
    )
    return retained_df.where(is_singleton).select(COLUMNS).union(deduplicated_df)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to weight each source and language by the square root of its size."""
    classifier = train_language_classifier(docs, read_labels(spark, sf_dir))
    return sample_mixture(with_mixing_rates(docs.select(COLUMNS), classifier)).select(
        COLUMNS
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into batches by length bucket, returning one row per sequence."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_similar_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing to Parquet after each."""
    docs = read_documents(spark, sf_dir)
    with workspace(spark) as save:
        for _, stage in STAGES:
            docs = save(stage(spark, docs, sf_dir))
        return materialize(docs)
