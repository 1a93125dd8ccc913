"""Connected components using distributed union-find."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, pmod, xxhash64

from ratetide.llm.hashing import mix64
from ratetide.llm.tables import Save

EDGES_PER_TASK = 250_000


def union_find(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node ID in each node's component. Nodes are numbered from 0."""
    parents = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        roots_differ = parents[left] != parents[right]
        left = parents[left[roots_differ]]
        right = parents[right[roots_differ]]
    return parents


def _contract_local_components(
    edges_df: DataFrame, n_partitions: int, level: int
) -> DataFrame:
    """Hash-partition the edges and map each node to its root within each partition.

    Roots are chosen by a pseudorandom ``rank`` that changes at every level. Choosing by ID would
    remove only one node per level from a chain of ascending IDs.
    """

    def contract_partition(partition: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [partition["left"].to_numpy(), partition["right"].to_numpy()]
        )
        hashes = mix64(mix64(endpoints) + level).view(np.int64)
        ranks, first_indices, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        roots = union_find(len(ranks), *np.split(inverse, 2))
        nodes = endpoints[first_indices]
        return pa.table(
            {"node": nodes, "component": nodes[roots], "rank": ranks[roots]}
        )

    partitioned_df = edges_df.withColumn(
        "share", pmod(xxhash64("left", "right"), lit(n_partitions))
    )
    return partitioned_df.groupBy("share").applyInArrow(
        contract_partition, "node long, component long, rank long"
    )


def connected_components(
    edges_df: DataFrame, save: Save, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the ``left``-``right`` edge list with its ``component``, a member ID.

    Each task runs union-find on a bounded partition of the edges. Each node is then assigned the
    lowest-ranked root found by any task, and the remaining edges between roots form the next level.
    Edges are partitioned by both endpoints so that high-degree nodes do not cause skew.
    """
    parents_by_level = []
    while True:
        edges_df = save(
            edges_df.select("left", "right").where(col("left") != col("right"))
        )
        n_partitions = edges_df.count() // edges_per_task + 1
        local_roots_df = save(
            _contract_local_components(edges_df, n_partitions, len(parents_by_level))
        )
        if n_partitions == 1:
            break
        parents_df = save(
            local_roots_df.groupBy("node").agg(
                min_by("component", "rank").alias("parent")
            )
        )
        parents_by_level.append(parents_df)
        edges_df = (
            local_roots_df.join(parents_df.toDF("node", "left"), "node")
            .join(parents_df.toDF("component", "right"), "component")
            .select("left", "right")
            .distinct()
        )

    components_df = local_roots_df.select("node", "component")
    for parents_df in reversed(parents_by_level):
        joined_df = parents_df.join(
            components_df.toDF("parent", "component"), "parent", "left"
        )
        resolved_component = coalesce("component", "parent").alias("component")
        components_df = save(joined_df.select("node", resolved_component))
    return components_df
