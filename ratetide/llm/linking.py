"""Cluster similar items with MinHash LSH, without materializing all pairs in a bucket.

Two items are linked if their signatures share a band and their exact weighted Jaccard similarity
meets a threshold. Clusters are the connected components of *all* such links. Verification is
skipped only for pairs already known to be connected, so a large cluster of near-duplicates costs
little more than one comparison per member.

Buckets with the same *hub* (highest-degree member) form a neighbourhood and are verified together,
so an item is shuffled once or twice instead of once per band. Large neighbourhoods are split into
chunks. The first pass verifies each chunk independently, together with the hub. The second pass
compares items still not connected to the hub against all other chunks, one pair of chunks (a
*tile*) at a time.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from ratetide.llm.arrays import Batches, Ragged, concat_ranges, rebatch_by_group
from ratetide.llm.components import connected_components, union_find
from ratetide.llm.corpus_counts import SLICE_BYTES, CountLookup, count_keys
from ratetide.llm.hashing import mix64
from ratetide.llm.tables import Save, workspace
from ratetide.session import broadcast_if_small, get_shuffle_partitions

# Maps payloads to each item's distinct features, in ascending order, and their weights.
Features = Callable[[pa.ChunkedArray], tuple[Ragged, np.ndarray]]

CHUNK_ITEMS = 256

# Payloads larger than this count as multiple items when sizing chunks.
_ITEM_BYTES = 8 << 10

# Upper bound on the rounding error of single-precision sums.
_ROUNDING_TOLERANCE = 1e-4

_TILE_KEYS = ["hub", "low", "high"]


def band_keys(signatures: np.ndarray, n_bands: int) -> pa.Array:
    """Hash each band of ``signatures`` and pack the hashes into one binary value per row."""
    n_rows, n_hashes = signatures.shape
    keys = np.tile(mix64(np.arange(1, n_bands + 1)), (n_rows, 1))
    for start in range(0, n_hashes, n_bands):
        keys = mix64(keys ^ signatures[:, start : start + n_bands])
    return Ragged(keys.ravel(), np.arange(n_rows + 1) * n_bands).to_arrow()


def find_candidates(bands: DataFrame, save: Save) -> DataFrame:
    """Keep (``node``, ``bands``) rows that share a band, adding the shared bands as ``buckets``."""

    def find_shared_bands(rows: pa.Table, lookup_counts: CountLookup) -> pa.Table:
        keys = Ragged.from_arrow(rows["payload"], np.uint64)
        shared = keys.where(lookup_counts(keys.values) > 1)
        buckets = pa.ListArray.from_arrays(shared.offsets, shared.values.view(np.int64))
        candidates = pa.table(
            {"node": rows["node"], "bands": rows["payload"], "buckets": buckets}
        )
        return candidates.filter(shared.lengths > 0)

    def extract_keys(payloads: pa.Array) -> np.ndarray:
        return Ragged.from_arrow(payloads, np.uint64).values

    with workspace(bands.sparkSession) as save_temp:
        rows = save_temp(
            bands.toDF("node", "payload").withColumn("size", octet_length("payload"))
        )
        key_counts = count_keys(rows, extract_keys, 8, save_temp)
        return save(
            key_counts.map(
                find_shared_bands, "node long, bands binary, buckets array<long>"
            )
        )


def _sketches(features: Ragged, weights: np.ndarray) -> np.ndarray:
    """Sketch each row with signed feature hashing, which never increases the L1 distance."""
    n_bins = 1 << (len(weights) // len(features)).bit_length()
    hashes = features.values.view(np.int64)
    bins = np.repeat(np.arange(len(features)) * n_bins, features.lengths) + (
        hashes & (n_bins - 1)
    )
    sums = np.bincount(bins, np.copysign(weights, hashes), len(features) * n_bins)
    return sums.astype(np.float32).reshape(-1, n_bins)


class _TileItems:
    """Precomputed features and sketches for pairwise comparison of rows in a batch of tiles."""

    def __init__(self, rows: pa.Table, feature_fn: Features):
        self._features, weights = feature_fn(rows["payload"])
        self._weights = self._features.with_values(weights)
        self._totals = self._weights.sums()
        self._sketches = _sketches(self._features, weights)
        self._bands = Ragged.from_arrow(rows["bands"], np.uint64).values.reshape(
            rows.num_rows, -1
        )

    def _similarity(self, left: int, right: int) -> float:
        left_features = self._features[left]
        right_features = self._features[right]
        positions = left_features[:-1].searchsorted(right_features)
        min_weights = np.minimum(self._weights[left][positions], self._weights[right])
        intersection = min_weights[left_features[positions] == right_features].sum()
        return intersection / (self._totals[left] + self._totals[right] - intersection)

    def linked(self, pairs: np.ndarray, threshold: float) -> np.ndarray:
        """Return the row pairs that share a band and meet the similarity threshold.

        Sketches prune most non-matching pairs at about 1% of the cost of an exact comparison.
        """
        pairs = pairs[
            (self._bands[pairs[:, 0]] == self._bands[pairs[:, 1]]).any(axis=1)
        ]
        distances = np.abs(
            self._sketches[pairs[:, 0]] - self._sketches[pairs[:, 1]]
        ).sum(axis=1)
        max_distances = self._totals[pairs].sum(axis=1) * (
            (1 - threshold) / (1 + threshold) + _ROUNDING_TOLERANCE
        )
        pairs = pairs[distances <= max_distances]
        return pairs[
            np.array([self._similarity(*pair) for pair in pairs.tolist()]) >= threshold
        ]


def _merge_linked_labels(
    items: _TileItems, rows: pa.Table, offsets: np.ndarray, threshold: float
) -> np.ndarray:
    """Merge the labels of linked rows within each tile and return each row's new label.

    Vectorized across tiles: step ``i`` compares row ``i`` of every tile with the rows after it.
    In a two-chunk tile, rows of the first chunk are compared only with rows of the second.
    """
    labels, clusters = np.unique(rows["label"].to_numpy(), return_inverse=True)
    chunks = rows["chunk"].to_numpy()
    tile_starts = offsets[:-1]
    tile_stops = offsets[1:]
    splits = tile_starts + Ragged(chunks == rows["low"].to_numpy(), offsets).sums(
        np.int64
    )
    is_single_chunk = (rows["low"].to_numpy() == rows["high"].to_numpy())[tile_starts]
    for step in range((splits - tile_starts).max()):
        is_active = tile_starts + step < splits
        left_rows = tile_starts[is_active] + step
        right_starts = np.where(
            is_single_chunk[is_active], left_rows + 1, splits[is_active]
        )
        counts = tile_stops[is_active] - right_starts
        pairs = np.column_stack(
            [np.repeat(left_rows, counts), concat_ranges(right_starts, counts)]
        )
        pairs = pairs[clusters[pairs[:, 0]] != clusters[pairs[:, 1]]]
        if len(pairs):
            clusters = union_find(
                len(labels), *clusters[items.linked(pairs, threshold)].T
            )[clusters]
    return labels[clusters]


def _verify_candidates(
    tiles: DataFrame, items: DataFrame, feature_fn: Features, threshold: float
) -> DataFrame:
    """Return edges between ``label`` values linked within a tile, at most one per input row."""

    def verify_tiles(batches: Batches) -> Batches:
        for rows, offsets in rebatch_by_group(
            batches, _TILE_KEYS, "payload", SLICE_BYTES
        ):
            labels = rows["label"].to_numpy()
            merged = _merge_linked_labels(
                _TileItems(rows, feature_fn), rows, offsets, threshold
            )
            yield pa.record_batch({"left": labels, "right": merged}).filter(
                labels != merged
            )

    return (
        tiles.select(*_TILE_KEYS, "chunk", "node", "label")
        .join(items.select("node", "bands", "payload"), "node")
        .repartition(get_shuffle_partitions(items.sparkSession), *_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "chunk", col("node") != col("hub"))
        .mapInArrow(verify_tiles, "left long, right long")
    )


def _build_neighbourhoods(items: DataFrame, chunk_items: int, save: Save) -> DataFrame:
    """Pair each ``hub`` with its buckets' other members and their ``share`` of chunk capacity."""
    share = least(greatest(col("size") / _ITEM_BYTES, lit(1)) / chunk_items, lit(1))
    members = items.select(
        "node",
        share.alias("share"),
        size("buckets").alias("degree"),
        explode("buckets").alias("bucket"),
    )
    hubs = members.groupBy("bucket").agg(
        F.max(struct("degree", "node"))["node"].alias("hub")
    )
    joined = members.join(save(hubs), "bucket").where(col("node") != col("hub"))
    return joined.select("hub", "node", "share").distinct()


def _assign_chunk(n_chunks: Column) -> Column:
    return pmod(xxhash64("node"), n_chunks)


def _build_initial_tiles(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """Build one tile per neighbourhood chunk, replicating the hub to each."""
    n_chunks = col("chunks")
    chunked = members.join(sizes, "hub").select(
        "hub", "node", _assign_chunk(n_chunks).alias("chunk")
    )
    hubs = sizes.select("hub", "hub", explode(sequence(lit(0), n_chunks - 1)))
    tile_columns = {"low": col("chunk"), "high": col("chunk"), "label": col("node")}
    return chunked.union(hubs).withColumns(tile_columns)


def _build_remaining_tiles(
    members: DataFrame, clusters: DataFrame, save: Save
) -> DataFrame:
    """Pair chunks of members outside their hub's cluster with every chunk in the neighbourhood."""
    label = coalesce("component", "node")
    labelled = save(
        members.join(clusters, "node", "left")
        .join(clusters.toDF("hub", "hub_component"), "hub", "left")
        .withColumns(
            {"label": label, "loose": label != coalesce("hub_component", "hub")}
        )
    )
    is_unmatched = col("loose")
    n_unmatched = col("n_loose")
    n_matched = col("n_settled")
    sizes = labelled.groupBy("hub").agg(
        ceil(F.sum(when(is_unmatched, col("share")).otherwise(0))).alias("n_loose"),
        ceil(F.sum(when(~is_unmatched, col("share")).otherwise(0))).alias("n_settled"),
    )
    chunk = when(is_unmatched, _assign_chunk(n_unmatched)).otherwise(
        n_unmatched + _assign_chunk(n_matched)
    )
    n_partners = when(is_unmatched, n_unmatched + n_matched).otherwise(n_unmatched)
    return (
        labelled.join(save(sizes.where(n_unmatched > 0)), "hub")
        .withColumn("chunk", chunk)
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .withColumns(
            {"low": least("chunk", "partner"), "high": greatest("chunk", "partner")}
        )
    )


def cluster_candidates(
    candidates: DataFrame,
    payloads: DataFrame,
    feature_fn: Features,
    threshold: float,
    save: Save,
    chunk_items: int = CHUNK_ITEMS,
) -> DataFrame:
    """Return ``node`` and ``component`` for every candidate with at least one verified link.

    ``payloads`` holds the ``node`` and ``payload`` of each candidate. ``chunk_items`` limits the
    work per task and does not affect the result.
    """
    items = save(
        candidates.join(payloads, "node").withColumn("size", octet_length("payload"))
    )
    members = save(_build_neighbourhoods(items, chunk_items, save))
    sizes = save(members.groupBy("hub").agg(ceil(F.sum("share")).alias("chunks")))
    edges = _verify_candidates(
        _build_initial_tiles(members, sizes), items, feature_fn, threshold
    )
    clusters = connected_components(edges, save)

    multi_chunk_hubs = sizes.where(col("chunks") > 1).select("hub")
    if multi_chunk_hubs.isEmpty():
        return clusters
    tiles = _build_remaining_tiles(
        members.join(broadcast_if_small(multi_chunk_hubs), "hub"), clusters, save
    )
    edges = _verify_candidates(tiles, items, feature_fn, threshold).distinct()
    return connected_components(edges.union(clusters), save)
