"""Approximate cosine similarity self-join using locality-sensitive hashing (LSH).

Random hyperplanes give each vector a bit signature, and each band of bits maps to a bucket
(Charikar, 2002). Only IDs and signatures are shuffled to the buckets. A pair with close signatures
is emitted by the first band in which it collides, and only then joined to its two vectors.
A skewed bucket, such as many pegs to one currency, is split into blocks for separate tasks.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from ratetide.session import materialize, get_shuffle_partitions

# Pickle this module by value so it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# False negative probability for a pair exactly at the threshold; it is lower for more similar pairs.
MISS_PROBABILITY = 1e-5
# Shuffling a signature once costs about as much as comparing it with this many others.
BUCKET_SIZE = 1024
_BLOCK_SIZE_IN_BUCKETS = 2
_SEED = 0
# Number of leading signature bits whose Hamming distance estimates the angle between two vectors.
_SKETCH_BITS = 256

Batches = Iterator[pa.RecordBatch]


class _LshSearch(NamedTuple):
    bands: int
    bits: int
    # Maximum Hamming distance between sketches. A pair at the threshold exceeds it with a
    # probability below MISS_PROBABILITY.
    radius: float

    @classmethod
    def sized_for(
        cls, n_vectors: int, threshold: float, bucket_size: int
    ) -> _LshSearch:
        """Choose LSH parameters. More vectors need more bits per band, and therefore more bands."""
        bits = max(1, math.ceil(math.log2(max(n_vectors, 1) / bucket_size)))
        flip_prob = math.acos(threshold) / math.pi
        bands = math.ceil(
            math.log(MISS_PROBABILITY) / math.log1p(-((1 - flip_prob) ** bits))
        )
        return cls(
            bands,
            bits,
            _SKETCH_BITS * flip_prob + 5 * math.sqrt(_SKETCH_BITS * flip_prob + 1),
        )

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return the bucket ID of each signature in each band."""
        signature_bits = np.unpackbits(signatures.view(np.uint8), axis=1)[
            :, : self.bands * self.bits
        ]
        return signature_bits.reshape(-1, self.bands, self.bits) @ (
            1 << np.arange(self.bits)
        )


def _arrow_to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    combined = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    return combined.flatten().to_numpy().reshape(len(combined), -1)


def _matrix_to_arrow(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
    )


def _compute_signatures(search: _LshSearch, size: int, batches: Batches) -> Batches:
    n_planes = 64 * math.ceil(max(search.bands * search.bits, _SKETCH_BITS) / 64)
    normals = np.random.default_rng(_SEED).standard_normal((size, n_planes))
    for batch in batches:
        signatures = np.packbits(
            _arrow_to_matrix(batch["vector"]) @ normals > 0, axis=1
        ).view(np.int64)
        columns = {
            "signature": _matrix_to_arrow(signatures),
            "buckets": _matrix_to_arrow(search.buckets(signatures)),
        }
        yield pa.record_batch({"id": batch["id"], **columns})


def _find_candidate_pairs(search: _LshSearch, tile: pa.Table) -> pa.Table:
    """Return the pairs within the Hamming radius, across two blocks of a bucket or within one block."""
    band, low_block, high_block = (
        tile[name][0].as_py() for name in ("band", "low_block", "high_block")
    )
    signatures = _arrow_to_matrix(tile["signature"])
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == block)
        for block in (low_block, high_block)
    )
    hamming_distances = np.zeros((len(left), len(right)), np.uint16)
    for word in signatures.view(np.uint64).T[: _SKETCH_BITS // 64]:
        hamming_distances += np.bitwise_count(word[left, None] ^ word[right])
    is_candidate = hamming_distances <= search.radius
    row, column = np.nonzero(
        np.triu(is_candidate, 1) if low_block == high_block else is_candidate
    )
    left_idx, right_idx = left[row], right[column]
    for prev_buckets in search.buckets(signatures).T[:band]:
        is_new_pair = prev_buckets[left_idx] != prev_buckets[right_idx]
        left_idx = left_idx[is_new_pair]
        right_idx = right_idx[is_new_pair]
    return pa.table(
        {"one": tile["id"].take(left_idx), "other": tile["id"].take(right_idx)}
    )


def _compute_cosine_similarities(batches: Batches) -> Batches:
    for batch in batches:
        vectors_a, vectors_b = (
            _arrow_to_matrix(batch[name]) for name in ("vector_a", "vector_b")
        )
        norms = np.linalg.norm(vectors_a, axis=1) * np.linalg.norm(vectors_b, axis=1)
        similarities = np.minimum(np.sum(vectors_a * vectors_b, axis=1) / norms, 1.0)
        yield batch.select(["id_a", "id_b"]).append_column(
            "similarity", pa.array(similarities)
        )


def find_similar_pairs(
    vectors: DataFrame, size: int, threshold: float, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return pairs (``id_a`` < ``id_b``) with an exact cosine ``similarity`` of at least ``threshold``.

    ``vectors`` must have a string ``id`` and a non-zero ``vector`` of ``size`` doubles.
    """
    if not 0 < threshold < 1:
        raise ValueError(f"the threshold must lie between 0 and 1, not at {threshold}")
    materialized = materialize(vectors)
    search = _LshSearch.sized_for(materialized.count(), threshold, bucket_size)
    signature_schema = "id string, signature array<bigint>, buckets array<bigint>"
    signatures = materialize(
        materialized.mapInArrow(
            partial(_compute_signatures, search, size), signature_schema
        )
    )
    entries = signatures.select(
        "id", "signature", posexplode("buckets").alias("band", "bucket")
    )

    n_blocks = ceil(count("*") / (bucket_size * _BLOCK_SIZE_IN_BUCKETS))
    block_counts = entries.groupBy("band", "bucket").agg(n_blocks.alias("blocks"))
    tile_cols = ["band", "bucket", "low_block", "high_block"]
    tiled = (
        entries.join(block_counts.where("blocks > 1"), ["band", "bucket"], "left")
        .fillna({"blocks": 1})
        .withColumn("block", pmod(xxhash64("id"), col("blocks")))
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumn("low_block", least("block", "partner"))
        .withColumn("high_block", greatest("block", "partner"))
    )
    return (
        tiled.repartition(get_shuffle_partitions(vectors.sparkSession), *tile_cols)
        .groupBy(*tile_cols)
        .applyInArrow(
            lambda tile: _find_candidate_pairs(search, tile), "one string, other string"
        )
        .selectExpr("least(one, other) AS id_a", "greatest(one, other) AS id_b")
        .join(materialized.selectExpr("id AS id_a", "vector AS vector_a"), "id_a")
        .join(materialized.selectExpr("id AS id_b", "vector AS vector_b"), "id_b")
        .mapInArrow(
            _compute_cosine_similarities, "id_a string, id_b string, similarity double"
        )
        .where(col("similarity") >= threshold)
    )
