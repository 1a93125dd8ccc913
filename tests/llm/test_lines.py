import random

import numpy as np
import pytest

from ratetide.llm.arrays import Ragged
from ratetide.llm.components import connected_components
from ratetide.llm.hashing import mix64
from ratetide.llm.lines import LineMinHash, minhash_signatures, remove_similar_lines
from ratetide.llm.tables import workspace
from tests.llm.corpus import (
    brute_force_components,
    documents,
    apply_random_edits,
    generate_text,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)


def brute_force_deduplicate_lines(texts: list[str]) -> list[str]:
    lines = [
        (doc_id, line) for doc_id, text in enumerate(texts) for line in text.split("\n")
    ]
    shingles = [
        {line[start : start + 5] for start in range(max(1, len(line) - 4))}
        for _, line in lines
    ]

    def is_linked(left, right):
        return (
            len(shingles[left] & shingles[right])
            / len(shingles[left] | shingles[right])
            >= 0.8
        )

    component_ids = brute_force_components(len(shingles), is_linked)
    unique_lines = [
        entry for index, entry in enumerate(lines) if component_ids[index] == index
    ]
    return [
        "\n".join(line for doc_id, line in unique_lines if doc_id == n)
        for n in range(len(texts))
    ]


def test_signature_match_rate_estimates_jaccard_similarity():
    shingle_hashes = Ragged(mix64(np.r_[0:90, 10:100]), np.array([0, 90, 180]))
    left, right = minhash_signatures(shingle_hashes, 4000)
    assert np.mean(left == right) == pytest.approx(0.8, abs=0.03)


@pytest.mark.parametrize("chunk_items", [3, 256])
def test_deduplication_matches_brute_force_for_any_chunk_size(spark, chunk_items):
    lines = [
        apply_random_edits(generate_text("banner", 50), n, 1 + n % 4) for n in range(70)
    ]
    lines += [
        apply_random_edits(generate_text(n // 2, 30), n, n % 3) for n in range(150)
    ] + ["ok"] * 20
    random.Random(0).shuffle(lines)
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    minhash = LineMinHash(chunk_items=chunk_items)
    cleaned = remove_similar_lines(documents(spark, enumerate(texts)), minhash)
    expected = brute_force_deduplicate_lines(texts)
    assert 80 < sum(len(text.splitlines()) for text in expected) < 190
    assert [row.text for row in cleaned.orderBy("doc_id").collect()] == expected


@pytest.mark.parametrize("edges_per_task", [150, 10_000])
def test_connected_components_merge_across_tasks(spark, edges_per_task):
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, n) for n in range(1001, 1200)]
    pairs = [(-n, -n - 1) for n in range(2, 100, 2)]
    edges = spark.createDataFrame(
        chain + star + pairs * 2 + [(7, 7)], "left long, right long"
    )
    with workspace(spark) as save:
        actual = connected_components(edges, save, edges_per_task).collect()
    groups = {}
    for node, component in sorted(actual):
        groups.setdefault(component, []).append(node)
    expected = [[*range(301)], [*range(1000, 1200)], *map(sorted, pairs)]
    assert sorted(groups.values()) == sorted(expected)


def test_edge_case_rows(spark):
    many_lines = "\n".join(generate_text(n, 8) for n in range(20_000))
    long_line = generate_text("wide", 100_000, [f"{n:x}" for n in range(4096)])
    cases = [
        (1, None, "", []),
        (2, "", "", []),
        (3, "a\n\n \nA\nb\n", "a\n\n \nb\n", [3]),
        (4, "b\na", "", [0, 1]),
        (5, "row given twice", "row given twice", []),
        (5, "row given twice", "row given twice", []),
        (6, "first without an id\nc", "c", [0]),
        (7, many_lines, many_lines, []),
        (8, f"{long_line}\n{apply_random_edits(long_line, 1, 9)}", long_line, [1]),
        (None, "first without an id", "first without an id", []),
    ]
    docs = add_conflicting_columns(
        documents(spark, [case[:2] for case in cases]), "removed_lines", "n_lines"
    )
    cleaned = sorted(
        check_and_drop_conflicting_columns(remove_similar_lines(docs)),
        key=lambda r: r["doc_id"] or 99,
    )
    assert [(row["text"], row["removed_lines"]) for row in cleaned] == [
        c[2:] for c in cases
    ]


def test_empty_input(spark):
    assert remove_similar_lines(documents(spark, [])).collect() == []
