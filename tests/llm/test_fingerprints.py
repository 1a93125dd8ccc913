import pytest
import xxhash
from pyspark.sql.functions import col

from ratetide.llm.fingerprints import (
    compare_versions,
    difference,
    fingerprint,
    paragraph_digests,
)
from tests.llm.corpus import add_conflicting_columns, check_and_drop_conflicting_columns

SCHEMA = "doc_id long, text string, new_text string"


def make_paragraphs(start: int, stop: int) -> str:
    return "\n".join(f"paragraph {number}" for number in range(start, stop))


def digests(text: str | None) -> set[int]:
    lines = [line.encode() for line in (text or "").split("\n") if line.strip()]
    return {
        int.from_bytes(xxhash.xxh64_digest(line, seed=42), signed=True)
        for line in lines
    }


def test_peeling_recovers_exact_paragraph_diff(spark):
    pairs = [(make_paragraphs(0, 3 * n), make_paragraphs(n, 5 * n)) for n in range(40)]
    pairs += [(None, ""), (" \n\t", None), (None, "new"), ("a\nb\na", "b\n\na")] + [
        ("x", "y")
    ] * 2
    pairs += [
        (make_paragraphs(0, 30_000), make_paragraphs(2, 30_001)),
        (make_paragraphs(0, 5000), "z" * 10**6),
    ]
    docs = add_conflicting_columns(
        spark.createDataFrame([(None, *pair) for pair in pairs], SCHEMA), "added"
    )
    actual = check_and_drop_conflicting_columns(compare_versions(docs))
    assert len(actual) == len(pairs)
    for row in actual:
        old = digests(row["text"])
        new = digests(row["new_text"])
        assert (row["removed"], row["added"]) == (sorted(old - new), sorted(new - old))
        assert row["likeness"] == (len(old & new) / len(old | new) if old | new else 1)
        assert row["complete"]
        assert (
            row["n_cells"] == 36
            if len(old ^ new) < 4
            else row["n_cells"] >= len(old ^ new)
        )


def test_stored_fingerprints_decode_small_diffs_and_flag_large_diffs_incomplete(spark):
    old_text = make_paragraphs(0, 500)
    rows = [
        (0, old_text, old_text),
        (1, old_text, make_paragraphs(1, 500)),
        (2, old_text, make_paragraphs(200, 700)),
    ]
    fingerprint_cols = (
        fingerprint(paragraph_digests(col(name))).alias(name)
        for name in ("text", "new_text")
    )
    fingerprints_df = spark.createDataFrame(rows, SCHEMA).select(
        "doc_id", *fingerprint_cols
    )
    diff_df = fingerprints_df.withColumn(
        "found", difference(col("text"), col("new_text"))
    )
    unchanged, small_diff, large_diff = sorted(diff_df.collect())
    assert unchanged.text == unchanged.new_text != small_diff.new_text
    assert (small_diff.found.complete, set(small_diff.found.removed)) == (
        True,
        digests("paragraph 0"),
    )
    assert not large_diff.found.complete
    assert "Python" not in diff_df._jdf.queryExecution().executedPlan().toString()


def test_empty_input(spark):
    assert compare_versions(spark.createDataFrame([], SCHEMA)).collect() == []


def test_rejects_cell_count_not_divisible_by_three(spark):
    with pytest.raises(ValueError, match="multiple of 3"):
        fingerprint(col("digests"), 10)
