"""Toxicity scoring with a subword classifier trained on the corpus's own labels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    xxhash64,
)

from ratetide.llm.arrays import iter_slices
from ratetide.llm.shipping import ship_library
from ratetide.llm.subwords import SubwordClassifier
from ratetide.llm.tables import text_or_empty

# Bytes of text per scoring slice. Subwords are extracted once per distinct word in a slice.
_SLICE_BYTES = 4 << 20


def is_holdout(doc_id: Column) -> Column:
    """Check if an id is in the deterministic 20% evaluation holdout. Null ids never are."""
    return coalesce(crc32(doc_id.cast("string")) % 5 == 0, lit(False))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 3000,
    max_bytes: int = 12 << 20,
) -> SubwordClassifier:
    """Train a classifier on the non-holdout documents with a ``toxic`` label of 0 or 1.

    Whole texts are sampled in id hash order, up to ``max_examples`` texts or ``max_bytes`` bytes
    per class. Null labels and ids are excluded, and texts are deduplicated within each class.
    """
    sort_key = xxhash64("doc_id").alias("order")
    toxic = col("toxic").cast("int").alias("toxic")
    train_labels = (
        labels.select("doc_id", toxic, sort_key)
        .where(~is_holdout(col("doc_id")))
        .distinct()
    )
    negatives, positives = (
        train_labels.where(col("toxic") == label).orderBy("order").limit(max_examples)
        for label in (0, 1)
    )
    class_window = Window.partitionBy("toxic").orderBy("order", "text")
    examples = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .where(octet_length("text") <= max_bytes)
        .join(broadcast(negatives.union(positives)), "doc_id")
        .groupBy("toxic", "text")
        .agg(F.min("order").alias("order"))
        .withColumn("bytes", F.sum(octet_length("text")).over(class_window))
        .where(col("bytes") <= max_bytes)
        .toArrow()
        .sort_by(
            [("order", "ascending"), ("toxic", "ascending"), ("text", "ascending")]
        )
    )
    model = SubwordClassifier.train(
        examples["text"].combine_chunks(), examples["toxic"].to_numpy()
    )
    # Release the training memory, which Arrow's pool would otherwise hold until the process exits.
    del examples
    pa.default_memory_pool().release_unused()
    return model


def with_toxicity(docs: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, and ``predicted``, which is 1 when ``score >= 0.5``.

    The score depends only on the full text, so duplicate rows get the same score. Null and empty
    texts get the bias-only baseline score. No shuffle is required.
    """
    ship_library(docs.sparkSession)
    scorer = docs.sparkSession.sparkContext.broadcast(model.scorer())

    @arrow_udf("double")
    def score_toxicity(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for chunk in iter_slices(texts, _SLICE_BYTES):
            scores[chunk] = scorer.value(texts[chunk])
        return pa.array(scores)

    # Mark the UDF nondeterministic so the optimizer does not evaluate it once for a filter and
    # again for the output.
    scored = docs.withColumn(
        "score", score_toxicity.asNondeterministic()(text_or_empty())
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
