"""Corpus-wide removal of exact and near-duplicate lines."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from ratetide.llm.arrays import Batches, Ragged, iter_slices
from ratetide.llm.corpus_counts import SLICE_BYTES, deduplicate_texts
from ratetide.llm.hashing import (
    distinct_in_rows,
    lowercase_code_points,
    mix64,
    shingle_hashes,
    short_window_hashes,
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
    document_key,
    is_blank,
    let,
    text_or_empty,
    with_struct_fields,
    workspace,
)
from ratetide.session import materialize


def minhash_signatures(shingles: Ragged, n_hashes: int) -> np.ndarray:
    """Compute ``n_hashes`` MinHash values per row, using odd multipliers as permutations."""
    multipliers = mix64(np.arange(1, n_hashes + 1)).astype(np.uint32) | 1
    values = shingles.values.astype(np.uint32) | 1
    permuted = np.empty_like(values)
    signatures = np.empty((n_hashes, len(shingles)), np.uint32)
    for multiplier, min_hashes in zip(multipliers, signatures):
        np.multiply(values, multiplier, out=permuted)
        np.minimum.reduceat(permuted, shingles.offsets[:-1], out=min_hashes)
    return signatures.T


@dataclass(frozen=True)
class LineMinHash:
    """Similarity threshold and MinHash LSH settings for line deduplication.

    The default bands detect a pair with similarity 0.8 with probability 0.998. ``chunk_items``
    limits the work per task and does not affect the result.
    """

    threshold: float = 0.8
    shingle_chars: int = 5
    n_bands: int = 20
    band_rows: int = 6
    chunk_items: int = CHUNK_ITEMS


def _cluster_similar_lines(
    lines: DataFrame, config: LineMinHash, save: Save
) -> DataFrame:
    def compute_bands(texts: pa.Array) -> pa.Array:
        code_points = lowercase_code_points(texts)
        shingles = shingle_hashes(
            code_points, config.shingle_chars, short_window_hashes
        )
        signatures = minhash_signatures(shingles, config.n_bands * config.band_rows)
        return band_keys(signatures, config.n_bands)

    def hash_batches(batches: Batches) -> Batches:
        for batch in batches:
            bands = [
                compute_bands(batch["text"][part])
                for part in iter_slices(batch["text"], SLICE_BYTES)
            ]
            yield pa.record_batch(
                {"node": batch["node"], "bands": pa.concat_arrays(bands)}
            )

    def extract_features(texts: pa.ChunkedArray) -> tuple[Ragged, np.ndarray]:
        code_points = lowercase_code_points(texts)
        shingles, _ = distinct_in_rows(
            shingle_hashes(code_points, config.shingle_chars)
        )
        return shingles, np.ones(len(shingles.values), np.uint32)

    line_bands = lines.select("node", "text").mapInArrow(
        hash_batches, "node long, bands binary"
    )
    candidates = find_candidates(line_bands, save)
    payloads = lines.select("node", col("text").alias("payload"))
    return cluster_candidates(
        candidates,
        payloads,
        extract_features,
        config.threshold,
        save,
        config.chunk_items,
    )


def _select_lines_to_keep(lines: DataFrame, clusters: DataFrame) -> DataFrame:
    """Collect line numbers to keep by document key: unclustered lines and each cluster's first."""
    first_lines = (
        lines.join(clusters, "node")
        .groupBy("component")
        .agg(F.min("place").alias("place"))
    )
    unclustered = lines.join(clusters, "node", "left_anti")
    positions = unclustered.select("place.*").union(first_lines.select("place.*"))
    # A document's lines are spread across partitions, so map-side aggregation would not help.
    by_document = positions.repartition("doc_id", "version").groupBy(
        "doc_id", "version"
    )
    line_numbers = by_document.agg(collect_list("number").alias("numbers"))
    return line_numbers.select(struct("doc_id", "version"), "numbers")


def _filter_lines(text: Column, keep_indices: Column) -> Column:
    """Drop non-blank lines not in ``keep_indices``.

    Returns a struct of the filtered ``text``, the original ``n_lines`` and ``removed_lines``.
    """

    def rewrite_text(lines: Column) -> Column:
        indices = sequence(lit(0), size(lines) - 1)
        non_blank = F.filter(indices, lambda index: ~is_blank(lines[index]))

        def drop_lines(removed: Column) -> Column:
            remaining = transform(
                array_except(indices, removed), lambda index: lines[index]
            )
            filtered_text = when(size(removed) > 0, array_join(remaining, "\n"))
            return struct(
                filtered_text.otherwise(text).alias("text"),
                size(lines).alias("n_lines"),
                removed.alias("removed_lines"),
            )

        return let(array_except(non_blank, coalesce(keep_indices, array())), drop_lines)

    return let(split(text, "\n"), rewrite_text)


def remove_similar_lines(
    docs: DataFrame, config: LineMinHash = LineMinHash()
) -> DataFrame:
    """Deduplicate similar lines, keeping the first of each cluster by ``doc_id`` and line number.

    Rewrites ``text`` and adds ``n_lines`` (the original line count) and ``removed_lines`` (the
    0-based indices of dropped lines). Lines are linked, within or across documents, if the Jaccard
    similarity of their lowercase character shingle sets meets the threshold. Clusters are the
    connected components of these links. Every link is verified on the full, untruncated lines.

    Lines shorter than a shingle match only exact duplicates, ignoring case. Blank lines are always
    kept. A text that is null or loses all its lines becomes empty. Null ids sort first, and ties
    on id are broken by a hash of the text. Rows with the same id and text are treated as one
    document and get the same result.
    """
    numbered_lines = posexplode(split(text_or_empty(), "\n")).alias("number", "text")
    all_lines = docs.select(document_key().alias("key"), "text").select(
        "key", numbered_lines
    )
    position = struct("key.doc_id", "key.version", "number")
    with workspace(docs.sparkSession) as save:
        non_blank = all_lines.where(~is_blank(col("text")))
        lines = save(deduplicate_texts(non_blank, F.min(position).alias("place")))
        lines_to_keep = materialize(
            _select_lines_to_keep(lines, _cluster_similar_lines(lines, config, save))
        )
    # Stage the indices to keep under an output column name to avoid collisions with other columns.
    joined = join_results(
        docs, document_key(), lines_to_keep.toDF("key", "removed_lines")
    )
    rewritten = _filter_lines(text_or_empty(), col("removed_lines"))
    return with_struct_fields(joined, rewritten)
