import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratetide.llm.arrays import Ragged
from ratetide.llm.prefix_free import suffix_array
from ratetide.llm.queries import repeated_passages
from ratetide.llm.repeats import remove_repeats
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_text,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)


def brute_force_remove_repeats(
    texts: list[str | None], size: int = 200
) -> list[tuple[list, bytes]]:
    """Return each text's removed spans and remaining bytes by counting every sliding window."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[offset : offset + size]
        for data in encoded_texts
        for offset in range(len(data) - size + 1)
    )
    results = []
    for data in encoded_texts:
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - size + 1):
            if window_counts[data[offset : offset + size]] > 1:
                duplicate_mask[offset : offset + size] = b"x" * size
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


def extract_removal_results(rows: list[dict]) -> list[tuple[list, bytes]]:
    return [
        ([tuple(span.values()) for span in row["removed_spans"]], row["kept_bytes"])
        for row in rows
    ]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                ["a", "\0", "ab" * 9, generate_text(1, 12), generate_text(2, 5)]
            ),
            max_size=12,
        ),
        min_size=1,
        max_size=4,
    )
)
def test_suffix_array_matches_naive_suffix_sort(fragment_lists):
    texts = [b"z", *("".join(fragments).encode() for fragments in fragment_lists)]
    suffixes = [text[offset:] for text in texts for offset in range(len(text))]
    sorted_offsets = suffix_array(
        Ragged.from_arrow(pa.array(texts)), np.arange(len(suffixes))
    )
    assert [suffixes[offset] for offset in sorted_offsets] == sorted(suffixes)


@pytest.mark.parametrize(("size", "core_limit"), [(200, 4096), (200, 2), (64, 5)])
def test_remove_repeats_matches_brute_force(spark, size, core_limit):
    passage = generate_text("passage", 70)
    texts = [
        f"{generate_text(n, n)} {passage} {generate_text(-n, 30 - n)}"
        for n in range(30)
    ]
    texts += [apply_random_edits(generate_text("near", 200), n, 3) for n in range(8)]
    for n in range(120):
        shared = generate_text(f"edge {n}", 90, "ab cd e fgh ij k".split())[
            : size - 1 + n % 3
        ]
        texts += [
            f"{generate_text(n, n % 5)}<{shared}>",
            f"{shared}]{generate_text(-n, n % 7)}",
        ]
    texts += [
        "a" * size,
        "b" * (size + 1),
        "xy" * 400 + "!" + "xy" * 70,
        "é" * 60 + "ê" * 150,
    ]
    texts += [
        generate_text("self", 50) + " | " + generate_text("self", 50),
        "q" * (size - 1),
        "q" * (size - 2),
    ]
    deduplicated_df = remove_repeats(
        documents(spark, enumerate(texts)), size, core_limit
    )
    assert extract_removal_results(
        deduplicated_df.toArrow().sort_by("doc_id").to_pylist()
    ) == brute_force_remove_repeats(texts, size)


def test_repeated_passages_matches_brute_force_on_sample_data(
    spark, small_dir, small_texts
):
    expected = [
        (doc_id, len(text.encode()), len(text.encode()) - len(kept_bytes), len(spans))
        + (hashlib.sha256(kept_bytes).hexdigest(),)
        for (doc_id, text), (spans, kept_bytes) in zip(
            small_texts.items(), brute_force_remove_repeats(list(small_texts.values()))
        )
    ]
    assert sorted(repeated_passages(spark, small_dir).collect()) == expected


def test_remove_repeats_handles_edge_case_rows(spark):
    duplicate_text = generate_text("twice", 60)
    long_text = generate_text("long", 150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, duplicate_text),
        (3, duplicate_text),
        (3, "short"),
        (4, "short"),
        (5, long_text),
    ]
    rows += [(None, long_text[500_000:500_300]), (6, "-" * 50_000)]
    actual = check_and_drop_conflicting_columns(
        remove_repeats(add_conflicting_columns(documents(spark, rows), "kept_bytes"))
    )
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    assert extract_removal_results(actual) == brute_force_remove_repeats(
        [row["text"] for row in actual]
    )


def test_remove_repeats_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
