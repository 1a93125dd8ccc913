"""Exact substring deduplication of a corpus using suffix arrays.

A *window* is the substring of ``min_bytes`` bytes at a given offset. Identical windows are adjacent
in the suffix order of the corpus. Prefix-free parsing computes that order at scale:

1. Parse the corpus and count its phrases. A window that fully contains a unique phrase cannot
   repeat, so only the *candidate segments* between such phrases are kept.
2. Group the windows that start in the same phrase into a *context*. They all contain the same
   *core* bytes around the phrase's closing trigger, as does any identical window elsewhere.
   Partitioning contexts by core therefore splits the suffix order into independent shards.
3. In each shard, combine the suffix arrays of the dictionary and the parse, and compare adjacent
   windows byte for byte. Hashes only route data, so collisions cannot cause false matches.

For a skewed core with too many contexts for one task, identical contexts are deduplicated and the
rest are split into narrower contexts with longer cores, down to single windows.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from ratetide.llm.arrays import (
    Batches,
    Ragged,
    concat_ranges,
    run_offsets,
    iter_slices,
    extract_substrings,
    rebatch_by_group,
)
from ratetide.llm.corpus_counts import CountLookup, count_keys, deduplicate_texts
from ratetide.llm.hashing import span_hashes
from ratetide.llm.prefix_free import TRIGGER_BYTES, TRIGGER_SPACING, parse, suffix_array
from ratetide.llm.tables import (
    Save,
    join_results,
    text_digest,
    let,
    text_or_empty,
    workspace,
)
from ratetide.session import broadcast_if_small, materialize, get_shuffle_partitions

# Maximum windows per context: initially, then after each split of skewed cores.
_WIDTHS = (64, 8, 1)

_CONTEXTS_PER_BATCH = 1 << 14
_SHARD_BYTES = 1 << 18


def _phrase_keys(payloads: pa.Array) -> np.ndarray:
    return span_hashes(parse(Ragged.from_arrow(payloads))).values


def _find_candidate_segments(
    rows: pa.Table, count_of: CountLookup, min_bytes: int
) -> pa.Table:
    """Return text segments such that each window that may repeat lies in exactly one of them."""
    texts = Ragged.from_arrow(rows["payload"])
    phrases = parse(texts)
    # A text's first and last phrases lack a trigger, so a copy elsewhere may parse differently.
    is_inner = np.ones(len(phrases.starts) + 1, bool)
    is_inner[phrases.offsets] = is_inner[phrases.offsets - 1] = False
    is_unique = is_inner[:-1] & (count_of(span_hashes(phrases).values) == 1)
    unique_starts = Ragged(phrases.starts, phrases.offsets).where(is_unique)

    starts = np.insert(
        unique_starts.values + 1, unique_starts.offsets[:-1], texts.offsets[:-1]
    )
    inner_stops = np.minimum(
        phrases.ends[is_unique] - 1, unique_starts.values + min_bytes
    )
    stops = np.insert(inner_stops, unique_starts.offsets[1:], texts.offsets[1:])
    fits_window = stops - starts >= min_bytes
    row_indices = np.repeat(np.arange(len(texts)), unique_starts.lengths + 1)[
        fits_window
    ]
    return pa.table(
        {
            "node": rows["node"].take(row_indices),
            "start": starts[fits_window] - texts.offsets[row_indices],
            "bytes": extract_substrings(
                texts.values, starts[fits_window], stops[fits_window]
            ),
        }
    )


def _window_starts(segments: Ragged, min_bytes: int) -> np.ndarray:
    return concat_ranges(segments.offsets[:-1], segments.lengths - min_bytes + 1)


def _map_to_source_positions(
    rows: pa.Table, segments: Ragged, positions: np.ndarray
) -> dict:
    """Map ``positions`` in the segment buffer to the source ``node`` and ``start`` offset."""
    row_indices = np.searchsorted(segments.offsets, positions, "right") - 1
    starts = (
        rows["start"].to_numpy()[row_indices]
        + positions
        - segments.offsets[row_indices]
    )
    return {"node": rows["node"].to_numpy()[row_indices], "start": starts}


def _context_ranges(segments: Ragged, min_bytes: int) -> np.ndarray:
    """Return a ``(start, stop, lead)`` row for each run of windows that share an *anchor*.

    The anchor is ``lead`` bytes after the start. Anchors are placed at triggers and at fixed
    intervals before them, so identical windows have the same relative anchor. A window without a
    trigger gets its own anchor.
    """
    starts = _window_starts(segments, min_bytes)
    boundaries = parse(segments).starts
    boundaries = np.append(boundaries, len(segments.values))
    distances = np.repeat(boundaries[1:], np.diff(boundaries))[starts] - starts
    has_trigger = distances + TRIGGER_BYTES <= min_bytes
    anchors = starts + (distances - 1) % _WIDTHS[0] * has_trigger + 1
    runs = run_offsets(anchors, has_trigger)
    run_starts = starts[runs[:-1]]
    return np.column_stack(
        [run_starts, starts[runs[1:] - 1] + min_bytes, anchors[runs[:-1]] - run_starts]
    )


def _covered_ranges(
    rows: pa.Table, segments: Ragged, is_repeat: np.ndarray, min_bytes: int
) -> dict:
    """Return the source ranges covered by the windows whose starts are set in ``is_repeat``."""
    starts, stops = np.flatnonzero(np.diff(is_repeat, prepend=False)).reshape(-1, 2).T
    positions = _map_to_source_positions(rows, segments, starts)
    return positions | {"stop": positions["start"] + stops - starts + min_bytes - 1}


def _extract_contexts(segments_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return the segments' contexts, plus rows with a non-null ``stop`` for known repeated ranges.

    Identical contexts within a batch, such as those of a periodic text, are deduplicated.
    """

    def iter_contexts(rows: pa.Table) -> Iterator[pa.Table]:
        segments = Ragged.from_arrow(rows["bytes"])
        bounds = _context_ranges(segments, min_bytes)
        is_repeat = np.zeros(len(segments.values), bool)
        for offset in range(0, len(bounds), _CONTEXTS_PER_BATCH):
            starts, stops, leads = bounds[offset : offset + _CONTEXTS_PER_BATCH].T
            encoded = extract_substrings(
                segments.values, starts, stops
            ).dictionary_encode()
            dedup_keys = encoded.indices.to_numpy() * _WIDTHS[0] + leads
            _, unique_idx, inverse_idx, counts = np.unique_all(dedup_keys)
            is_duplicate = counts[inverse_idx] > 1
            is_repeat[
                concat_ranges(
                    starts[is_duplicate], (stops - starts)[is_duplicate] - min_bytes + 1
                )
            ] = True
            columns = {
                "bytes": encoded.take(unique_idx).dictionary_decode(),
                "lead": leads[unique_idx],
            }
            yield pa.table(
                _map_to_source_positions(rows, segments, starts[unique_idx]) | columns
            )
        yield pa.table(_covered_ranges(rows, segments, is_repeat, min_bytes))

    def extract_partition(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in iter_slices(batch["bytes"], _SHARD_BYTES):
                tables = iter_contexts(pa.table(batch[chunk]))
                yield from pa.concat_tables(
                    tables, promote_options="default"
                ).to_batches()

    return segments_df.mapInArrow(
        extract_partition, "node long, start long, bytes binary, lead long, stop long"
    )


def _split_contexts(contexts: DataFrame, width: int, min_bytes: int) -> DataFrame:
    """Split contexts into ones of at most ``width`` windows, counting back from the anchor."""
    lead = col("lead")
    n_windows = octet_length("bytes") - min_bytes + 1
    steps = sequence(floor((lead - n_windows) / width), floor((lead - 1) / width))
    anchor = lead - col("step").cast("int") * width
    offset = greatest(anchor - width, lit(0))
    n_bytes = least(anchor, n_windows) - offset + min_bytes - 1
    return contexts.withColumn("step", explode(steps)).select(
        "node",
        (col("start") + offset).alias("start"),
        substring("bytes", offset + 1, n_bytes).alias("bytes"),
        (anchor - offset).alias("lead"),
    )


def _with_core_hash(contexts: DataFrame, width: int, min_bytes: int) -> DataFrame:
    """Add ``core``, a hash of the bytes shared by all ``width`` windows before an anchor."""
    core = substring("bytes", col("lead"), lit(min_bytes + 1 - width))
    return contexts.withColumn("core", xxhash64(core))


def _find_repeats_in_shards(contexts: DataFrame, min_bytes: int) -> DataFrame:
    """Find repeated byte ranges by comparing windows that are adjacent in suffix order."""

    def compare_adjacent_windows(batches: Batches) -> Batches:
        for rows, core_offsets in rebatch_by_group(
            batches, ["core"], "bytes", _SHARD_BYTES
        ):
            rows = rows.filter(
                np.repeat(np.diff(core_offsets) > 1, np.diff(core_offsets))
            )
            if not rows.num_rows:
                continue
            segments = Ragged.from_arrow(rows["bytes"])
            order = suffix_array(segments, _window_starts(segments, min_bytes))
            n_windows = len(segments.values) - min_bytes + 1
            windows = np.ndarray(
                n_windows, f"S{min_bytes}", segments.values, strides=(1,)
            )[order]
            matches = np.flatnonzero(windows[1:] == windows[:-1])
            is_repeat = np.zeros(len(segments.values), bool)
            is_repeat[order[matches]] = is_repeat[order[matches + 1]] = True
            yield pa.record_batch(_covered_ranges(rows, segments, is_repeat, min_bytes))

    return (
        contexts.select("core", "node", "start", "bytes")
        .repartition(get_shuffle_partitions(contexts.sparkSession), "core")
        .sortWithinPartitions("core")
        .mapInArrow(compare_adjacent_windows, "node long, start long, stop long")
    )


def _find_repeated_ranges(
    texts: DataFrame, save: Save, min_bytes: int, core_limit: int
) -> DataFrame:
    """Return the repeated ``[start, stop)`` ranges in the distinct texts. Ranges may overlap."""
    payloads = texts.withColumnRenamed("text", "payload")
    phrase_counts = count_keys(payloads, _phrase_keys, TRIGGER_SPACING, save)
    find_segments = functools.partial(_find_candidate_segments, min_bytes=min_bytes)
    segments = save(
        phrase_counts.map(find_segments, "node long, start long, bytes binary")
    )
    extracted = save(
        _with_core_hash(_extract_contexts(segments, min_bytes), _WIDTHS[0], min_bytes)
    )

    range_dfs = [extracted.select("node", "start", "stop").dropna()]
    contexts = extracted.where("stop IS NULL")
    for width in (*_WIDTHS[1:], 1):
        core_counts = contexts.groupBy("core").count()
        hot_cores = broadcast_if_small(
            save(core_counts.where(col("count") > core_limit).select("core"))
        )
        range_dfs.append(
            save(
                _find_repeats_in_shards(
                    contexts.join(hot_cores, "core", "anti"), min_bytes
                )
            )
        )
        if hot_cores.isEmpty():
            break
        hot_contexts = contexts.join(hot_cores, "core", "semi")
        deduped = save(
            hot_contexts.groupBy("bytes", "lead")
            .agg(
                count("*").alias("copies"),
                F.min(struct("node", "start")).alias("first"),
            )
            .select("bytes", "lead", "copies", "first.*")
        )
        duplicates = hot_contexts.join(
            deduped.where(col("copies") > 1), ["bytes", "lead"], "semi"
        )
        range_dfs.append(
            duplicates.select("node", "start", col("start") + octet_length("bytes"))
        )
        contexts = save(
            _with_core_hash(
                _split_contexts(deduped, width, min_bytes), width, min_bytes
            )
        )
    return functools.reduce(DataFrame.union, range_dfs)


def _merge_overlapping_spans(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges into a sorted ``spans`` array for each ``node``."""
    node_window = Window.partitionBy("node").orderBy("start")
    prev_max_stop = F.max("stop").over(
        node_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_start = when(col("start") > coalesce(prev_max_stop, lit(-1)), col("start"))
    return (
        ranges.withColumn("opening", span_start)
        .select("node", F.max("opening").over(node_window).alias("start"), "stop")
        .groupBy("node", "start")
        .agg(F.max("stop").alias("stop"))
        .groupBy("node")
        .agg(sort_array(collect_list(struct("start", "stop"))).alias("spans"))
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    def extract_gaps(data: Column) -> Column:
        starts = concat(array(lit(0)), spans["stop"])
        stops = concat(spans["start"], array(octet_length(data)))
        return zip_with(
            starts, stops, lambda start, stop: substring(data, start + 1, stop - start)
        )

    return array_join(let(content, extract_gaps).cast("array<string>"), "").cast(
        "binary"
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, core_limit: int = 4096
) -> DataFrame:
    """Add ``removed_spans`` (maximal repeated byte ranges) and ``kept_bytes`` (the remainder).

    A byte is removed if it is part of a substring of ``min_bytes`` UTF-8 bytes that also occurs at
    another position, in the same document or another, overlapping or not. Every occurrence is
    removed, and matches never cross document boundaries. ``kept_bytes`` is binary because a span
    boundary can fall inside a multi-byte character. ``core_limit`` caps the contexts per core to
    bound task size and does not affect the result.

    Nothing is removed from texts that are null, empty or shorter than ``min_bytes``. Ids are
    ignored, so duplicate rows match each other and their entire text is removed. Texts of any
    length are searched in full.
    """
    if min_bytes < _WIDTHS[0]:
        raise ValueError(f"min_bytes must be at least {_WIDTHS[0]}")
    eligible = docs.select(text_or_empty().alias("text")).where(
        octet_length("text") >= min_bytes
    )
    span_type = "array<struct<start: long, stop: long>>"
    with workspace(docs.sparkSession) as save:
        texts = save(deduplicate_texts(eligible, count("*").alias("copies")))
        full_spans = texts.where(col("copies") > 1).select("node", lit(0), "size")
        spans = _merge_overlapping_spans(
            _find_repeated_ranges(texts, save, min_bytes, core_limit).union(full_spans)
        )
        spans_by_digest = texts.join(spans, "node").select(
            "digest", col("spans").alias("removed_spans")
        )
        spans_by_digest = materialize(spans_by_digest)
    removed_spans = col("removed_spans")
    return (
        join_results(docs, text_digest(text_or_empty()), spans_by_digest)
        .withColumn("removed_spans", coalesce(removed_spans, array().cast(span_type)))
        .withColumn(
            "kept_bytes", _remove_spans(text_or_empty().cast("binary"), removed_spans)
        )
    )
