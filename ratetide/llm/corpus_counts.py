"""Exact corpus-wide counts for keys whose cardinality is too high for one row per key.

Shingles and phrases outnumber documents a thousand to one, and most occur only once. Rows are
therefore processed in blocks of a few megabytes. Each block's distinct keys are packed into one
value per hash range and shuffled for aggregation, and only keys that occur more than once are
returned to the block. A key present in every row costs one entry per block, and a key present in
a single row costs eight bytes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    first,
    lit,
    monotonically_increasing_id,
    octet_length,
)

from ratetide.llm.arrays import Batches, Ragged, run_offsets, iter_slices
from ratetide.llm.tables import Save, text_digest
from ratetide.session import broadcast_if_small, get_shuffle_partitions

CountLookup = Callable[[np.ndarray], np.ndarray]
Transform = Callable[[pa.Table, CountLookup], pa.Table]

_BLOCK_BYTES = 4 << 20
_KEYS_PER_RANGE = 1 << 20
_BLOCK_COUNTS_SCHEMA = "block long, keys binary, counts binary"

# Fixed-point scale for logarithms, which makes their sum independent of summation order.
_LOG_STEPS = 1 << 16

# Slice size that keeps intermediate arrays in the CPU cache.
SLICE_BYTES = 1 << 17


def deduplicate_texts(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each distinct ``text`` with its ``digest``, ``size``, ``aggregates`` and ``node`` ID.

    Duplicates are combined map-side. The generated node IDs are stable only after saving.
    """
    return (
        df.groupBy(text_digest(col("text")).alias("digest"))
        .agg(first("text").alias("text"), *aggregates)
        .withColumns(
            {"size": octet_length("text"), "node": monotonically_increasing_id()}
        )
    )


@dataclass(frozen=True)
class CountedRows:
    """Blocks of ``node`` and ``payload`` rows, with corpus counts for their non-unique keys."""

    rows: DataFrame
    counts: DataFrame
    n_ranges: int

    def only(self, nodes_df: DataFrame) -> CountedRows:
        node_ids_df = broadcast_if_small(nodes_df.select("node"))
        return CountedRows(
            self.rows.join(node_ids_df, "node", "left_semi"), self.counts, self.n_ranges
        )

    def map(self, transform: Transform, schema: str) -> DataFrame:
        """Apply ``transform`` to small slices of rows, passing it a lookup for key counts."""

        def transform_slices(table: pa.Table, lookup_counts: CountLookup) -> pa.Table:
            row_slices = list(iter_slices(table["payload"], SLICE_BYTES)) or [
                slice(0, 0)
            ]
            return pa.concat_tables(
                transform(table[row_slice], lookup_counts) for row_slice in row_slices
            )

        return self._map_blocks(transform_slices, schema)

    def discount_copies(
        self, extract_keys: Callable[[pa.Array], Ragged], save: Save
    ) -> CountedRows:
        """Return the same rows with counts adjusted so that each near-duplicate group counts once.

        ``extract_keys`` returns each row's distinct keys. Their median count estimates the row's
        duplication factor. Each key's count is divided by the geometric mean of its rows' factors,
        which is robust to outliers, and rounded to an integer of at least 1.
        """
        n_ranges = self.n_ranges

        def aggregate_block(table: pa.Table, lookup_counts: CountLookup) -> pa.Table:
            key_chunks, log_chunks = [], []
            for row_slice in iter_slices(table["payload"], SLICE_BYTES):
                row_keys = extract_keys(table["payload"][row_slice])
                key_counts = row_keys.with_values(lookup_counts(row_keys.values))
                repeated_keys = row_keys.where(key_counts.values > 1)
                scaled_logs = np.rint(np.log2(_median_counts(key_counts)) * _LOG_STEPS)
                key_chunks.append(repeated_keys.values)
                log_chunks.append(np.repeat(scaled_logs, repeated_keys.lengths))
            keys, inverse = np.unique(np.concatenate(key_chunks), return_inverse=True)
            partial_sums = {
                "counts": np.bincount(inverse).astype(np.uint32),
                "logs": np.bincount(inverse, np.concatenate(log_chunks)),
            }
            return pa.table(
                _partition_key_counts(
                    table["block"][0].as_py(), n_ranges, keys, partial_sums
                )
            )

        by_range = self._map_blocks(
            aggregate_block, f"range long, {_BLOCK_COUNTS_SCHEMA}, logs binary"
        ).groupBy("range")
        counts_df = save(
            by_range.applyInArrow(_discount_range_counts, _BLOCK_COUNTS_SCHEMA)
        )
        return CountedRows(self.rows, counts_df, self.n_ranges)

    def _map_blocks(self, transform: Transform, schema: str) -> DataFrame:
        def transform_block(table: pa.Table, block_counts: pa.Table) -> pa.Table:
            keys = Ragged.from_arrow(block_counts["keys"], np.uint64).values
            keys, first_indices = np.unique(keys, return_index=True)
            counts = np.append(
                Ragged.from_arrow(block_counts["counts"], np.int64).values[
                    first_indices
                ],
                1,
            )
            index = pd.Index(keys)
            return transform(
                table, lambda query_keys: counts[index.get_indexer(query_keys)]
            ).combine_chunks()

        n_partitions = get_shuffle_partitions(self.rows.sparkSession)
        rows_df, counts_df = (
            df.repartition(n_partitions, "block") for df in (self.rows, self.counts)
        )
        by_block = rows_df.groupBy("block").cogroup(counts_df.groupBy("block"))
        return by_block.applyInArrow(transform_block, schema)


def _median_counts(counts: Ragged) -> np.ndarray:
    """Return the lower median of each row's counts, which is 1 unless most of its keys repeat."""
    medians = np.ones(len(counts), np.int64)
    lengths = counts.lengths
    for row in np.flatnonzero(2 * counts.where(counts.values > 1).lengths > lengths):
        medians[row] = np.sort(counts[row])[(lengths[row] - 1) // 2]
    return medians


def _partition_key_counts(
    block_id: int, n_ranges: int, keys: np.ndarray, partial_sums: dict[str, np.ndarray]
) -> pa.RecordBatch:
    """Pack a block's ascending ``keys`` and their ``partial_sums`` into one row per hash range."""
    range_ids = ((keys >> 32) * n_ranges >> 32).astype(np.int64)
    offsets = run_offsets(range_ids)
    return pa.record_batch(
        {
            "range": range_ids[offsets[:-1]],
            "block": np.full(len(offsets) - 1, block_id),
            "keys": Ragged(keys, offsets).to_arrow(),
            **{
                name: Ragged(values, offsets).to_arrow()
                for name, values in partial_sums.items()
            },
        }
    )


def _build_block_counts(
    entries: pa.Table, keys: Ragged, totals: np.ndarray
) -> pa.Table:
    repeated_keys = keys.where(totals > 1)
    counts = repeated_keys.with_values(totals[totals > 1])
    columns = {
        "block": entries["block"],
        "keys": repeated_keys.to_arrow(),
        "counts": counts.to_arrow(),
    }
    return pa.table(columns).filter(repeated_keys.lengths > 0)


def _sum_range_counts(entries: pa.Table) -> pa.Table:
    keys = Ragged.from_arrow(entries["keys"], np.uint64)
    _, inverse = np.unique(keys.values, return_inverse=True)
    partial_counts = Ragged.from_arrow(entries["counts"], np.uint32).values
    return _build_block_counts(
        entries, keys, np.bincount(inverse, partial_counts).astype(np.int64)[inverse]
    )


def _discount_range_counts(entries: pa.Table) -> pa.Table:
    keys = Ragged.from_arrow(entries["keys"], np.uint64)
    _, inverse = np.unique(keys.values, return_inverse=True)
    totals = np.bincount(
        inverse, Ragged.from_arrow(entries["counts"], np.uint32).values
    )
    log_sums = np.bincount(
        inverse, Ragged.from_arrow(entries["logs"], np.float64).values
    )
    duplication_factors = np.exp2(log_sums / totals / _LOG_STEPS)
    return _build_block_counts(
        entries, keys, np.rint(totals / duplication_factors).astype(np.int64)[inverse]
    )


def count_keys(
    df: DataFrame,
    extract_keys: Callable[[pa.Array], np.ndarray],
    bytes_per_key: int,
    save: Save,
) -> CountedRows:
    """Count the uniformly distributed 64-bit keys that ``extract_keys`` finds in the payloads.

    ``df`` must already be saved and have ``node``, ``payload`` and ``size`` (payload bytes)
    columns. ``bytes_per_key`` is an estimate used only to size tasks.
    """
    n_rows, n_bytes = df.agg(count("*"), coalesce(F.sum("size"), lit(0))).first()
    n_ranges = get_shuffle_partitions(df.sparkSession) + n_bytes // (
        bytes_per_key * _KEYS_PER_RANGE
    )
    rows_per_block = max(1, _BLOCK_BYTES * n_rows // (n_bytes + 1))
    block_expr = call_function("div", col("node"), lit(rows_per_block))
    blocks_df = df.select("node", "payload", block_expr.alias("block"))

    def count_block_keys(block_id: int, payloads: pa.Array) -> pa.RecordBatch:
        key_chunks = [
            extract_keys(payloads[row_slice])
            for row_slice in iter_slices(payloads, SLICE_BYTES)
        ]
        keys, counts = np.unique(np.concatenate(key_chunks), return_counts=True)
        return _partition_key_counts(
            block_id, n_ranges, keys, {"counts": counts.astype(np.uint32)}
        )

    def emit_partial_counts(batches: Batches) -> Batches:
        for batch in batches:
            block_ids = batch["block"].to_numpy()
            offsets = run_offsets(block_ids)
            for start, stop in zip(offsets, offsets[1:]):
                yield count_block_keys(block_ids[start], batch["payload"][start:stop])

    by_range = blocks_df.mapInArrow(
        emit_partial_counts, f"range long, {_BLOCK_COUNTS_SCHEMA}"
    ).groupBy("range")
    return CountedRows(
        blocks_df,
        save(by_range.applyInArrow(_sum_range_counts, _BLOCK_COUNTS_SCHEMA)),
        n_ranges,
    )
