"""Detect near-duplicate documents using weighted MinHash over TF-IDF shingles.

A shingle's weight is its term frequency times ``1 + ln((1 + N) / (1 + df))``, where ``df`` is its
document frequency among the ``N`` distinct texts in the corpus. This downweights boilerplate
relative to unique content. Near duplicates collectively count once towards ``df`` (see
``CountedRows.discount_copies``). Counting them separately would treat their shared content as
boilerplate, so their similarity would drop as the number of copies grew.

Signatures use improved consistent weighted sampling (Ioffe, 2010): the probability that two texts
produce the same sample equals their weighted Jaccard similarity.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from ratetide.llm.arrays import Ragged
from ratetide.llm.corpus_counts import CountLookup, count_keys, deduplicate_texts
from ratetide.llm.hashing import (
    distinct_in_rows,
    split_lowercase_words,
    shingle_hashes,
    span_hashes,
)
from ratetide.llm.linking import (
    CHUNK_ITEMS,
    band_keys,
    find_candidates,
    cluster_candidates,
)
from ratetide.llm.tables import (
    Save,
    join_results,
    text_digest,
    text_or_empty,
    workspace,
)
from ratetide.session import materialize

_WEIGHTED_SHINGLE_DTYPE = np.dtype([("shingle", np.uint64), ("weight", np.float64)])
_TABLE_BITS = 12
_SHINGLES_PER_BATCH = 512
_BYTES_PER_WORD = 6


@functools.cache
def _random_tables(n_samples: int) -> list[np.ndarray]:
    """Return random tables for ``r``, ``ln c`` and ``beta``, indexed by different shingle bits."""
    rng = np.random.default_rng(0)
    shape = (1 << _TABLE_BITS, n_samples)
    tables = (
        rng.gamma(2, size=shape),
        np.log(rng.gamma(2, size=shape)),
        rng.random(shape),
    )
    return [table.astype(np.float32) for table in tables]


def weighted_signature(
    shingles: np.ndarray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Return one hash per sample, combining the selected shingle and its quantized weight ``t``."""
    sample_indices = np.arange(n_samples)
    tables = _random_tables(n_samples)
    table_rows = [
        shingles >> (index * _TABLE_BITS) & ((1 << _TABLE_BITS) - 1)
        for index in range(3)
    ]
    log_weights = np.log(weights).astype(np.float32)[:, None]
    min_log_a = np.full(n_samples, np.inf)
    signature = np.zeros(n_samples, np.uint64)
    for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
        batch = slice(start, start + _SHINGLES_PER_BATCH)
        r, log_c, beta = (
            table.take(rows[batch].view(int), 0)
            for table, rows in zip(tables, table_rows)
        )
        t = np.floor(log_weights[batch] / r + beta)
        log_a = log_c - r * (t - beta + 1)
        selected = log_a.argmin(axis=0)
        hashes = shingles[batch][selected] + t[selected, sample_indices].astype(
            np.int64
        ).view(np.uint64)
        signature = np.where(
            log_a[selected, sample_indices] < min_log_a, hashes, signature
        )
        min_log_a = np.minimum(min_log_a, log_a[selected, sample_indices])
    return signature


def _unpack_weighted_shingles(payloads: pa.ChunkedArray) -> tuple[Ragged, np.ndarray]:
    vectors = Ragged.from_arrow(payloads, _WEIGHTED_SHINGLE_DTYPE)
    return (
        vectors.with_values(vectors.values["shingle"].copy()),
        vectors.values["weight"].copy(),
    )


@dataclass(frozen=True)
class WeightedMinHash:
    """Similarity threshold and locality-sensitive hashing (LSH) settings for matching texts.

    The default banding finds a pair with similarity 0.8 with probability 0.9996. ``chunk_items``
    limits the work per task and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 20
    band_rows: int = 5
    chunk_items: int = CHUNK_ITEMS


def _cluster_similar_texts(
    texts_df: DataFrame, config: WeightedMinHash, save: Save
) -> DataFrame:
    n_texts = texts_df.count()
    n_samples = config.n_bands * config.band_rows

    def extract_shingles(payloads: pa.Array) -> tuple[Ragged, np.ndarray]:
        word_hashes = span_hashes(split_lowercase_words(payloads))
        return distinct_in_rows(shingle_hashes(word_hashes, config.shingle_words))

    def compute_tfidf(
        batch: pa.Table, lookup_counts: CountLookup
    ) -> tuple[Ragged, Ragged]:
        shingles, counts = extract_shingles(batch["payload"])
        # Scale IDF to exactly 1 for shingles unique to a text, so rounding errors do not drop
        # pairs at the threshold.
        idf = 1 - np.log((1 + lookup_counts(shingles.values)) / 2) / (
            1 + np.log((1 + n_texts) / 2)
        )
        return shingles, shingles.with_values(counts * idf)

    def compute_band_keys(batch: pa.Table, lookup_counts: CountLookup) -> pa.Table:
        shingles, weights = compute_tfidf(batch, lookup_counts)
        signatures = np.empty((batch.num_rows, n_samples), np.uint64)
        for row in range(batch.num_rows):
            signatures[row] = weighted_signature(shingles[row], weights[row], n_samples)
        return pa.table(
            {"node": batch["node"], "bands": band_keys(signatures, config.n_bands)}
        )

    def pack_weighted_shingles(batch: pa.Table, lookup_counts: CountLookup) -> pa.Table:
        shingles, weights = compute_tfidf(batch, lookup_counts)
        vectors = np.empty(len(shingles.values), _WEIGHTED_SHINGLE_DTYPE)
        vectors["shingle"], vectors["weight"] = shingles.values, weights.values
        return pa.table(
            {"node": batch["node"], "payload": shingles.with_values(vectors).to_arrow()}
        )

    payloads_df = texts_df.withColumnRenamed("text", "payload")
    counted_rows = count_keys(
        payloads_df,
        lambda payloads: extract_shingles(payloads)[0].values,
        _BYTES_PER_WORD,
        save,
    )
    counted_rows = counted_rows.discount_copies(
        lambda payloads: extract_shingles(payloads)[0], save
    )
    candidates = find_candidates(
        counted_rows.map(compute_band_keys, "node long, bands binary"), save
    )
    vectors_df = counted_rows.only(candidates).map(
        pack_weighted_shingles, "node long, payload binary"
    )
    return cluster_candidates(
        candidates,
        vectors_df,
        _unpack_weighted_shingles,
        config.threshold,
        save,
        config.chunk_items,
    )


def _assign_duplicate_groups(
    docs: DataFrame, config: WeightedMinHash, save: Save
) -> DataFrame:
    """Return ``digest``, ``group_id``, ``group_size`` and ``kept`` for each distinct text."""
    sort_key = struct(col("doc_id").isNull().alias("is_null"), "doc_id").alias("place")
    keyed_df = docs.select(sort_key, text_or_empty().alias("text"))
    texts_df = save(
        deduplicate_texts(
            keyed_df, F.min("place").alias("place"), count("*").alias("rows")
        )
    )
    clustered_df = texts_df.join(
        _cluster_similar_texts(texts_df, config, save), "node", "left"
    )
    members_df = save(
        clustered_df.select(
            "digest", "place", "rows", coalesce("component", "node").alias("component")
        )
    )
    representative = F.min(struct("place", "digest")).alias("first")
    groups_df = save(
        members_df.groupBy("component").agg(
            representative, F.sum("rows").alias("group_size")
        )
    )
    return members_df.join(groups_df, "component").select(
        "digest",
        col("first.place.doc_id").alias("group_id"),
        "group_size",
        (col("first.digest") == col("digest")).alias("kept"),
    )


def mark_near_duplicates(
    docs: DataFrame, config: WeightedMinHash = WeightedMinHash()
) -> DataFrame:
    """Add ``group_id`` (the smallest ``doc_id`` in the group), ``group_size`` and ``kept``.

    Documents match if their weighted Jaccard similarity is at least the threshold, and groups are
    the connected components of these matches. Every match is verified against all shingles of both
    full texts. Words are split on whitespace and lowercased.

    A text shorter than the shingle size becomes a single shingle, so null, empty and blank texts
    form one group. ``kept`` flags the first document in each group, ordered by id (nulls last) and
    then by text digest. Rows with the same id and text all count towards ``group_size`` and get the
    same ``kept`` value.
    """
    with workspace(docs.sparkSession) as save:
        marked_df = join_results(
            docs,
            text_digest(text_or_empty()),
            materialize(_assign_duplicate_groups(docs, config, save)),
        )
    return marked_df.withColumn(
        "kept", col("kept") & col("doc_id").eqNullSafe(col("group_id"))
    )
