"""Near-duplicate embedding detection: retrieve by binary code, then rerank by exact cosine.

The hash tables hold only binary codes. A full vector is shuffled only to buckets where its code
has a neighbour within the Hamming radius. Skewed buckets are split into chunks, and each pair of
chunks (a *tile*) is processed independently. Tiles emit link counts and spanning trees instead of
all matching pairs.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    xxhash64,
)

from ratetide.llm.arrays import Batches, Ragged, rebatch_by_group
from ratetide.llm.binary_codes import CODE_BITS, Quantizer, hamming_distances
from ratetide.llm.components import connected_components, union_find
from ratetide.llm.tables import Save, join_results, workspace
from ratetide.session import broadcast_if_small, materialize, get_shuffle_partitions

_TILE_KEYS = ["table", "key", "low", "high"]
_ROWS_PER_BATCH = 1024


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & exists(vector, lambda value: value != 0)


def _arrow_to_matrix(column: pa.ChunkedArray | pa.Array, dtype: type) -> np.ndarray:
    return Ragged.from_arrow(column, dtype).values.reshape(len(column), -1)


def _matrix_to_arrow(matrix: np.ndarray) -> pa.Array:
    return Ragged(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_arrow()


def _rescale_vectors(vectors: pa.Array) -> np.ndarray:
    """Scale vectors by powers of two so squaring stays in range. Preserves cosine similarity."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _encode(vectors: DataFrame, quantizer: Quantizer) -> DataFrame:
    def encode_batches(batches: Batches) -> Batches:
        for batch in batches:
            for rows in pa.table(batch).to_batches(_ROWS_PER_BATCH):
                scaled = _rescale_vectors(rows["vector"])
                bits = quantizer.bits(_l2_normalize(scaled))
                yield pa.record_batch(
                    {
                        "node": rows["node"],
                        "copies": rows["copies"],
                        "vector": _matrix_to_arrow(scaled),
                        "code": _matrix_to_arrow(
                            np.packbits(bits[:, :CODE_BITS], axis=1)
                        ),
                        "keys": pa.array(list(quantizer.keys(bits))),
                    }
                )

    schema = "node long, copies long, vector binary, code binary, keys array<long>"
    return vectors.select("node", "copies", "vector").mapInArrow(encode_batches, schema)


def _assign_tiles(encoded: DataFrame, chunk_rows: int, save: Save) -> DataFrame:
    """Split each hash table's buckets into chunks and replicate codes to their chunk's tiles."""
    entries = encoded.select("node", "code", posexplode("keys").alias("table", "key"))
    sizes = entries.groupBy("table", "key").agg(
        ceil(count("*") / chunk_rows).alias("chunks")
    )
    skewed_buckets = broadcast_if_small(save(sizes.where(col("chunks") > 1)))
    n_chunks = coalesce("chunks", lit(1))
    return (
        entries.join(skewed_buckets, ["table", "key"], "left")
        .withColumn("chunk", pmod(xxhash64("node"), n_chunks))
        .withColumn("partner", explode(sequence(lit(0), n_chunks - 1)))
        .withColumns(
            {"low": least("chunk", "partner"), "high": greatest("chunk", "partner")}
        )
        .select(*_TILE_KEYS, "chunk", "node", "code")
    )


def _partition_by_tile(df: DataFrame) -> DataFrame:
    partitioned = df.repartition(get_shuffle_partitions(df.sparkSession), *_TILE_KEYS)
    return partitioned.sortWithinPartitions(*_TILE_KEYS, "chunk")


def _match_codes_within_radius(
    rows: pa.Table, offsets: np.ndarray, radius: int
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield each tile's two chunk slices and a mask of the pairs within Hamming ``radius``."""
    codes = _arrow_to_matrix(rows["code"], np.uint64)
    chunks = rows["chunk"].to_numpy()
    for start, stop in zip(offsets, offsets[1:]):
        split = start + np.count_nonzero(chunks[start:stop] == chunks[start])
        low = slice(start, split)
        high = slice(split, stop)
        if rows["low"][start] == rows["high"][start]:
            yield low, low, np.triu(
                hamming_distances(codes[low], codes[low]) <= radius, 1
            )
        else:
            yield low, high, hamming_distances(codes[low], codes[high]) <= radius


def _retrieve_candidates(tiles: DataFrame, radius: int) -> DataFrame:
    """Keep rows that have a neighbour within Hamming ``radius`` in the same tile."""

    def filter_candidates(batches: Batches) -> Batches:
        for rows, offsets in rebatch_by_group(batches, _TILE_KEYS, "code", 1 << 20):
            has_match = np.zeros(rows.num_rows, bool)
            for low, high, matches in _match_codes_within_radius(rows, offsets, radius):
                has_match[low] |= matches.any(axis=1)
                has_match[high] |= matches.any(axis=0)
            yield from rows.drop_columns("code").filter(has_match).to_batches()

    return _partition_by_tile(tiles).mapInArrow(
        filter_candidates, tiles.drop("code").schema
    )


def _rerank(candidates: DataFrame, radius: int, threshold: float) -> DataFrame:
    """Verify candidates by exact cosine, returning ``links`` and ``root`` per linked node and tile.

    A pair that collides in several hash tables is counted only in the first.
    """

    def rerank_batches(batches: Batches) -> Batches:
        for rows, offsets in rebatch_by_group(batches, _TILE_KEYS, "vector", 1 << 20):
            vectors = _arrow_to_matrix(rows["vector"], np.float64)
            norms = np.linalg.norm(vectors, axis=1)
            keys = (
                rows["keys"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(rows.num_rows, -1)
            )
            nodes, copies, tables = (
                rows[name].to_numpy() for name in ("node", "copies", "table")
            )
            links = np.zeros(rows.num_rows, np.int64)
            roots = nodes.copy()
            for low, high, matches in _match_codes_within_radius(rows, offsets, radius):
                for table in range(tables[low.start]):
                    matches &= keys[low, table, None] != keys[high, table]
                cosines = (
                    vectors[low] @ vectors[high].T / np.outer(norms[low], norms[high])
                )
                matches &= cosines >= threshold
                links[low] += matches @ copies[high]
                links[high] += copies[low] @ matches
                left, right = np.nonzero(matches)
                tile_nodes = nodes[low.start : high.stop]
                root_indices = union_find(
                    len(tile_nodes), left, right + high.start - low.start
                )
                roots[low.start : high.stop] = tile_nodes[root_indices]
            yield pa.record_batch(
                {"node": nodes, "links": links, "root": roots}
            ).filter(links > 0)

    return _partition_by_tile(candidates).mapInArrow(
        rerank_batches, "node long, links long, root long"
    )


def _summarize_links(
    distinct_vectors: DataFrame, links: DataFrame, save: Save
) -> DataFrame:
    """Compute ``n_links`` and ``component_id`` for each distinct ``vector``."""
    edges = links.select(
        col("node").alias("left"), col("root").alias("right")
    ).distinct()
    members = save(
        distinct_vectors.join(connected_components(edges, save), "node", "left")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    component_ids = save(
        members.groupBy("component").agg(F.min("first").alias("component_id"))
    )
    n_links = (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links")
    return members.join(component_ids, "component").select(
        "vector", n_links, "component_id"
    )


def link_embeddings(
    df: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    sample_size: int = 5000,
    chunk_rows: int = 512,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to rows of ``vec_id`` and ``embedding``.

    Two rows are linked if the index retrieves the pair and their double-precision cosine
    similarity is at least ``threshold``. ``recall`` is the target recall for pairs exactly at the
    threshold. The index is fitted on at most ``sample_size`` vectors but contains all of them.
    ``component_id`` is the smallest ``vec_id`` in the connected component, and ``kept`` flags rows
    with that id. ``chunk_rows`` limits the work per task and does not affect the result.

    Vectors that are null, empty or zero, or contain null or non-finite values, are never linked.
    A separate index is built for each vector dimension. Duplicate rows link to each other.
    ``component_id`` is null only if every id in the component is null.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    vector = col("embedding").cast("array<double>")
    spark = df.sparkSession
    with workspace(spark) as save:
        distinct_vectors = save(
            df.where(_is_valid_vector(vector))
            .groupBy(vector.alias("vector"))
            .agg(count("*").alias("copies"), F.min("vec_id").alias("first"))
            .withColumn("node", monotonically_increasing_id())
        )
        link_dfs = [
            spark.range(0).select(
                *(col("id").alias(n) for n in ("node", "links", "root"))
            )
        ]
        for dim, n_vectors in (
            distinct_vectors.groupBy(size("vector")).count().collect()
        ):
            dim_vectors = distinct_vectors.where(size("vector") == dim)
            sample = (
                dim_vectors.select("vector")
                .orderBy(xxhash64("vector"))
                .limit(sample_size)
                .toArrow()
            )
            normalized_sample = _l2_normalize(
                _rescale_vectors(sample["vector"].combine_chunks())
            )
            quantizer = Quantizer.fit(normalized_sample, n_vectors, threshold, recall)
            encoded = save(_encode(dim_vectors, quantizer))
            candidates = _retrieve_candidates(
                _assign_tiles(encoded, chunk_rows, save), quantizer.radius
            )
            link_dfs.append(
                save(
                    _rerank(
                        candidates.join(encoded, "node"), quantizer.radius, threshold
                    )
                )
            )
        summary = materialize(
            _summarize_links(
                distinct_vectors, functools.reduce(DataFrame.union, link_dfs), save
            )
        )
    component_id = coalesce("component_id", "vec_id").cast("long")
    return join_results(df, vector, summary).withColumns(
        {
            "n_links": coalesce("n_links", lit(0)),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(col("vec_id")),
        }
    )
