"""Build training batches from length buckets whose boundaries minimise padding."""

from __future__ import annotations

import bisect
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    least,
    lit,
    sequence,
    shiftright,
    size,
    xxhash64,
)

from ratetide.llm.arrays import lengths_to_offsets
from ratetide.llm.tables import text_or_empty
from ratetide.llm.tokenizing import Vocabulary, token_length
from ratetide.session import materialize, get_shuffle_partitions


def optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return up to ``n_buckets`` bucket upper bounds that minimise total padding.

    ``histogram`` maps each length to its sequence count. Uses dynamic programming: ``cost[j]`` is
    the minimum token count, including padding, for the ``j`` shortest lengths, and each pass allows
    one more bucket.
    """
    lengths = sorted(histogram)
    cumulative_counts = lengths_to_offsets([histogram[length] for length in lengths])
    cost = cumulative_counts * np.array([0, *lengths])
    splits = [np.zeros(len(cost), int)]
    for _ in range(min(n_buckets, len(lengths)) - 1):
        previous_cost = cost.copy()
        split = np.zeros(len(cost), int)
        for end, length in enumerate(lengths, 1):
            candidate_costs = (
                previous_cost[:end]
                + (cumulative_counts[end] - cumulative_counts[:end]) * length
            )
            split[end], cost[end] = candidate_costs.argmin(), candidate_costs.min()
        splits.append(split)
    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = splits.pop()[end]
    return boundaries[::-1]


def _split_into_sequences(lengths_df: DataFrame, max_length: int) -> DataFrame:
    start = col("token_start")
    starts = sequence(lit(0), col("length") - 1, lit(max_length))
    return lengths_df.select("*", explode(starts).alias("token_start")).select(
        "doc_id",
        "copies",
        start,
        least(col("length") - start, lit(max_length)).alias("size"),
    )


def _numbered(sequences_df: DataFrame) -> DataFrame:
    """Return one row per sequence copy, with its ``position`` within its bucket in hash order.

    The leading hash bits range-partition each bucket into stripes. Stripes are numbered in parallel
    and offset by the row count of the preceding stripes, so no task has to sort an entire bucket.
    """
    stripe_bits = get_shuffle_partitions(sequences_df.sparkSession).bit_length() + 2
    striped_df = sequences_df.withColumn("hash", xxhash64("doc_id", "token_start"))
    striped_df = striped_df.withColumn("stripe", shiftright("hash", 64 - stripe_bits))
    stripe_sizes_df = striped_df.groupBy("bucket", "stripe").agg(
        F.sum("copies").alias("rows")
    )
    stripe_offset = F.sum("rows").over(
        Window.partitionBy("bucket").orderBy("stripe")
    ) - col("rows")
    offsets_df = stripe_sizes_df.select(
        "bucket", "stripe", stripe_offset.alias("stripe_start")
    )
    stripe_window = Window.partitionBy("bucket", "stripe").orderBy(
        "hash", "doc_id", "token_start", "size"
    )
    return (
        striped_df.withColumn(
            "before", F.sum("copies").over(stripe_window) - col("copies")
        )
        .join(offsets_df, ["bucket", "stripe"])
        .withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))
        .withColumn("position", col("stripe_start") + col("before") + col("copy"))
    )


def pack_lengths(
    lengths_df: DataFrame,
    max_length: int = 2048,
    n_buckets: int = 16,
    token_budget: int = 65_536,
) -> DataFrame:
    """Assign documents (``doc_id``, ``n_tokens``) to batches, returning one row per sequence.

    Documents longer than ``max_length`` are split into several sequences, so no tokens are dropped
    and the histogram has at most ``max_length`` entries. Each sequence covers ``n_tokens`` tokens
    from ``token_start``, is padded to its ``bucket``'s ``padded_length``, and occupies one ``slot``
    in batch ``batch_id``. Every batch except the last in each bucket holds as many sequences as fit
    in ``token_budget``, including padding. The order is pseudorandom but independent of
    partitioning.

    Duplicate rows are all packed and distinguished by ``copy``. Rows without tokens are skipped.
    """
    if not 0 < max_length <= token_budget or n_buckets < 1:
        raise ValueError(
            "a bucket is needed, and max_length must lie between 1 and token_budget"
        )
    typed_df = lengths_df.select("doc_id", col("n_tokens").cast("long").alias("length"))
    distinct_df = materialize(
        typed_df.groupBy("doc_id", "length").agg(F.count("*").alias("copies"))
    )
    sequences_df = _split_into_sequences(
        distinct_df.where(col("length") > 0), max_length
    )
    histogram = dict(sequences_df.groupBy("size").sum("copies").collect())

    boundaries = optimal_boundaries(histogram, n_buckets) or [max_length]
    bucket_counts = np.zeros(len(boundaries), np.int64)
    for length, count in histogram.items():
        bucket_counts[bisect.bisect_left(boundaries, length)] += count
    batch_sizes = token_budget // np.array(boundaries)
    batch_offsets = lengths_to_offsets(-(-bucket_counts // batch_sizes))

    bucket = col("bucket")
    position = col("position")
    smaller_boundaries = F.filter(
        lit(boundaries), lambda boundary: boundary < col("size")
    )
    batch_size = lit(batch_sizes.tolist())[bucket]
    batch_id = lit(batch_offsets.tolist())[bucket] + call_function(
        "div", position, batch_size
    )
    return _numbered(
        sequences_df.withColumn("bucket", size(smaller_boundaries))
    ).select(
        "doc_id",
        "copy",
        "token_start",
        col("size").alias("n_tokens"),
        "bucket",
        lit(boundaries)[bucket].alias("padded_length"),
        batch_id.alias("batch_id"),
        (position % batch_size).alias("slot"),
    )


def pack_documents(
    docs: DataFrame, tokenizer_path: str | None = None, **packing_options: int
) -> DataFrame:
    """Apply ``pack_lengths`` to each full text's token count plus one end-of-text token.

    Null or empty texts therefore yield a one-token sequence. Only ``doc_id`` and ``text`` are read;
    other input columns are dropped.
    """
    length = token_length(
        text_or_empty(), Vocabulary.load(docs.sparkSession, tokenizer_path)
    )
    return pack_lengths(
        docs.select("doc_id", (length + 1).alias("n_tokens")), **packing_options
    )
