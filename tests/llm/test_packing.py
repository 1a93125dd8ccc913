import itertools
import random
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st

from ratetide.llm.packing import optimal_boundaries, pack_documents, pack_lengths
from tests.llm.corpus import documents, generate_text, add_conflicting_columns
from tests.support import settings


def count_padded_tokens(histogram, boundaries) -> int:
    return sum(
        n * min(b for b in boundaries if b >= length) for length, n in histogram.items()
    )


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 99), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, n_buckets):
    candidates = itertools.combinations_with_replacement(histogram, n_buckets - 1)
    min_padded_tokens = min(
        count_padded_tokens(histogram, [*candidate, max(histogram)])
        for candidate in candidates
    )
    boundaries = optimal_boundaries(histogram, n_buckets)
    assert len(boundaries) <= n_buckets
    assert count_padded_tokens(histogram, boundaries) == min_padded_tokens


def test_batches_are_full_and_contain_each_token_once(spark):
    rng = random.Random(0)
    rows = [(n, rng.randint(1, 250)) for n in range(900)] + [(900, 7)] * 450
    lengths = spark.createDataFrame(
        [*rows, (901, 0), (902, None)], "doc_id long, n_tokens int"
    )
    options = {"max_length": 100, "n_buckets": 4, "token_budget": 450}
    packed = pack_lengths(lengths, **options).collect()

    token_positions = defaultdict(list)
    batches = defaultdict(list)
    for row in sorted(packed):
        token_positions[row.doc_id, row.copy] += range(
            row.token_start, row.token_start + row.n_tokens
        )
        batches[row.batch_id].append(row)
    assert [
        (doc_id, positions) for (doc_id, _), positions in token_positions.items()
    ] == [(doc_id, [*range(n_tokens)]) for doc_id, n_tokens in rows]
    histogram = Counter(row.n_tokens for row in packed)
    min_padded_tokens = count_padded_tokens(histogram, optimal_boundaries(histogram, 4))
    assert sum(row.padded_length for row in packed) == min_padded_tokens
    assert sorted(batches) == [*range(len(batches))]
    partial_batch_counts = Counter()
    for batch in batches.values():
        (padded_length,) = {row.padded_length for row in batch}
        assert sorted(row.slot for row in batch) == [*range(len(batch))]
        assert max(row.n_tokens for row in batch) <= padded_length <= 450 / len(batch)
        partial_batch_counts[padded_length] += len(batch) < 450 // padded_length
    assert max(partial_batch_counts.values()) <= 1

    with settings(spark, {"spark.sql.shuffle.partitions": 37}):
        assert sorted(
            pack_lengths(lengths.repartition(5), **options).collect()
        ) == sorted(packed)


def test_edge_case_rows(spark, encode):
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, "no id"),
        (4, generate_text(0, 200_000)),
    ]
    actual, expected = Counter(), Counter()
    for row in pack_documents(
        add_conflicting_columns(documents(spark, rows), "bucket", "n_tokens")
    ).collect():
        actual[row.doc_id] += row.n_tokens
    for doc_id, text in rows:
        expected[doc_id] += len(encode(text)) + 1
    assert actual == expected


def test_empty_input(spark):
    assert pack_documents(documents(spark, [])).collect() == []
