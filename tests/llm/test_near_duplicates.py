import math
from collections import Counter, defaultdict
from statistics import geometric_mean, median_low

import numpy as np
import pytest

from ratetide.llm.hashing import mix64
from ratetide.llm.near_duplicates import (
    WeightedMinHash,
    mark_near_duplicates,
    weighted_signature,
)
from ratetide.llm.queries import near_duplicates
from tests.llm.corpus import (
    brute_force_components,
    documents,
    apply_random_edits,
    generate_text,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)


def brute_force_group_ids(texts: list[str]) -> list[int]:
    def count_shingles(text):
        words = text.lower().split()
        return Counter(
            tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
        )

    distinct_texts = set(texts)
    doc_freq = Counter(
        shingle for text in distinct_texts for shingle in count_shingles(text)
    )
    median_freqs = defaultdict(list)
    for shingles in map(count_shingles, distinct_texts):
        median = median_low(doc_freq[key] for key in shingles)
        for key in shingles:
            median_freqs[key].append(median)
    adjusted_freq = {
        key: max(1, round(n / geometric_mean(median_freqs[key])))
        for key, n in doc_freq.items()
    }
    idf = {
        key: 1 + math.log((1 + len(distinct_texts)) / (1 + n))
        for key, n in adjusted_freq.items()
    }
    vectors = [
        {key: n * idf[key] for key, n in count_shingles(text).items()} for text in texts
    ]
    totals = [sum(vector.values()) for vector in vectors]

    def is_linked(left, right):
        left_vec = vectors[left]
        right_vec = vectors[right]
        intersection = sum(
            min(left_vec[key], right_vec[key])
            for key in left_vec.keys() & right_vec.keys()
        )
        return intersection / (totals[left] + totals[right] - intersection) >= 0.8

    return brute_force_components(len(texts), is_linked)


@pytest.mark.parametrize("size", [10, 3000])
def test_signature_match_rate_estimates_weighted_jaccard_similarity(size):
    rng = np.random.default_rng(1)
    shingles = mix64(np.arange(1, size + 1))
    left, right = rng.uniform(0.2, 9, (2, size))
    matches = weighted_signature(shingles, left, 2000) == weighted_signature(
        shingles, right, 2000
    )
    similarity = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert matches.mean() == pytest.approx(similarity, abs=0.04)


@pytest.mark.parametrize("chunk_items", [4, 256])
def test_groups_match_brute_force_for_any_chunk_size(spark, chunk_items):
    texts = [
        apply_random_edits(generate_text("crowd", 300), n, 1 + n % 6) for n in range(60)
    ]
    texts += [
        apply_random_edits(generate_text(n // 2, 200), n, 1 + n % 3) for n in range(60)
    ]
    texts += [generate_text("chain", 400)]
    for n in range(12):
        texts.append(apply_random_edits(texts[-1], f"link {n}", 4))
    marked = mark_near_duplicates(
        documents(spark, enumerate(texts)), WeightedMinHash(chunk_items=chunk_items)
    )
    expected = brute_force_group_ids(texts)
    assert len(set(expected)) == 40
    assert sorted(
        marked.select("doc_id", "group_id", "group_size", "kept").collect()
    ) == [
        (n, group, expected.count(group), n == group)
        for n, group in enumerate(expected)
    ]


def test_skewed_bucket_with_many_false_positives_matches_brute_force(spark):
    texts = [
        apply_random_edits(generate_text("crowd", 300), n, 2 + n % 8) for n in range(60)
    ]
    texts += [
        apply_random_edits(text, f"again {n}") for n, text in enumerate(texts[:16])
    ]
    minhash = WeightedMinHash(chunk_items=4)
    marked = mark_near_duplicates(documents(spark, enumerate(texts)), minhash)
    expected = brute_force_group_ids(texts)
    assert 20 < len(set(expected)) < 50
    assert sorted(marked.select("doc_id", "group_id").collect()) == list(
        enumerate(expected)
    )


def test_sample_corpus_groups_match_brute_force(spark, small_dir, small_texts):
    ids = list(small_texts)
    expected = [ids[n] for n in brute_force_group_ids(list(small_texts.values()))]
    assert [
        row.group_id for row in sorted(near_duplicates(spark, small_dir).collect())
    ] == expected


def compute_group_ids(spark, texts: list[str]) -> list[int]:
    marked = mark_near_duplicates(documents(spark, enumerate(texts)))
    return [
        row.group_id for row in sorted(marked.select("doc_id", "group_id").collect())
    ]


@pytest.mark.parametrize("n_copies", [1, 30, 600])
def test_detects_near_duplicates_for_any_group_size(spark, n_copies):
    # Four edits preserve at least 176 of 196 shingles, so Jaccard similarity is at least 0.81.
    original = generate_text("original", 200)
    copies = [apply_random_edits(original, n, 4) for n in range(n_copies)]
    rewritten = [
        apply_random_edits(original, f"rewrite {n}", 50) for n in range(n_copies // 10)
    ]
    texts = [original, *copies, *rewritten, *(generate_text(n, 200) for n in range(50))]
    assert compute_group_ids(spark, texts) == [0] * (1 + n_copies) + list(
        range(1 + n_copies, len(texts))
    )


def test_detects_near_duplicates_exactly_at_threshold(spark):
    # Each near-duplicate shares 80 of its 100 shingles with the original.
    original = generate_text("original", 84)
    texts = [
        original,
        *(f"{original} ending{n} {generate_text(n, 19)}" for n in range(20)),
    ]
    assert compute_group_ids(spark, texts) == [0] * 21


def test_boilerplate_is_downweighted(spark):
    footer = generate_text("footer", 60)
    pages = [f"{generate_text(n, 140)} {footer}" for n in range(100)]
    stubs = [f"stub number{n} of{n} five{n} {footer}" for n in range(5)]
    assert compute_group_ids(spark, [*pages, *stubs, generate_text(7, 140)]) == [
        *range(105),
        7,
    ]


def test_edge_case_rows(spark):
    long_text = generate_text("long", 300_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "two words"),
        (5, "TWO\twords"),
        (6, "words two"),
    ]
    rows += [
        (7, long_text),
        (8, apply_random_edits(long_text, 1, 50)),
        (9, "twice"),
        (9, "twice"),
        (9, "same id"),
    ]
    rows += [(None, "two words"), (None, "no id")]
    marked = check_and_drop_conflicting_columns(
        mark_near_duplicates(add_conflicting_columns(documents(spark, rows), "kept"))
    )
    actual = [(r["doc_id"], r["group_id"], r["group_size"], r["kept"]) for r in marked]
    assert Counter(actual) == Counter(
        [
            (1, 1, 3, True),
            (2, 1, 3, False),
            (3, 1, 3, False),
            (4, 4, 3, True),
            (5, 4, 3, False),
        ]
        + [
            (6, 6, 1, True),
            (7, 7, 2, True),
            (8, 7, 2, False),
            (9, 9, 2, True),
            (9, 9, 2, True),
        ]
        + [(9, 9, 1, True), (None, 4, 3, False), (None, None, 1, True)]
    )


def test_empty_input(spark):
    assert mark_near_duplicates(documents(spark, [])).collect() == []
