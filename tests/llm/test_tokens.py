import heapq
import itertools
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ratetide.llm.arrays import Ragged
from ratetide.llm.huffman import CanonicalCode, code_lengths
from ratetide.llm.prefix_counts import (
    PrefixCounter,
    count_prefix_tokens,
    with_token_steps,
    longest_prefix_within_budget,
)
from ratetide.llm.queries import token_counts, token_files
from ratetide.llm.token_files import TokenFile, read_token_files, write_token_files
from ratetide.llm.tokenizing import Vocabulary, encode_texts, word_cache
from tests.llm.corpus import (
    documents,
    generate_text,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)

# Synthetic fragments that exercise every pre-tokenization rule.
FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\r",
    "\xa0",
    " ",
    "　",
    "\x85",
    "\x1c",
    "\0",
    "'",
    "'ll",
]
FRAGMENTS += [
    "'re",
    "'s",
    "l",
    "the",
    "ing",
    "é",
    "à",
    "日本",
    "🙂",
    "7",
    ".",
    ",",
    "<|",
    "|>",
    "=",
]
FRAGMENTS += ["<|endoftext|>", "international", "a" * 9]
EDGE_CASE_TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), min_size=1
)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary.load(spark)


@settings(max_examples=300, deadline=None)
@given(texts=EDGE_CASE_TEXTS)
def test_cached_word_encoding_matches_full_text_encoding(vocabulary, encode, texts):
    token_ids = encode_texts(pa.array(texts), vocabulary)
    assert [token_ids[i].tolist() for i in range(len(token_ids))] == [
        encode(text) for text in texts
    ]


@settings(max_examples=300, deadline=None)
@given(texts=EDGE_CASE_TEXTS)
def test_prefix_token_counts_match_encoding_each_prefix(vocabulary, encode, texts):
    token_steps = Ragged.from_arrow(
        word_cache(vocabulary, PrefixCounter).apply(pa.array(texts)), np.int8
    )
    for i, text in enumerate(texts):
        expected = [len(encode(text[: end + 1])) for end in range(len(text))]
        assert token_steps[i].cumsum().tolist() == expected


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(spark, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_token_steps_give_prefix_counts_and_longest_prefix_within_budget(spark, encode):
    text = "An international understanding, héllo"
    counts = [len(encode(text[:end])) for end in range(len(text) + 1)]
    assert counts != sorted(counts)
    docs_df = with_token_steps(
        documents(spark, [(doc_id, text) for doc_id in range(len(counts))])
    )
    token_steps = col("token_steps")
    doc_id = col("doc_id")
    assert sorted(
        docs_df.select(doc_id, count_prefix_tokens(token_steps, doc_id)).collect()
    ) == list(enumerate(counts))
    budgets = range(max(counts) + 2)
    prefix_lengths = [
        max(end for end, count in enumerate(counts) if count <= budget)
        for budget in budgets
    ]
    actual = docs_df.select(
        *(longest_prefix_within_budget(token_steps, budget) for budget in budgets)
    ).first()
    assert list(actual) == [
        (counts[-1], length, counts[length]) for length in prefix_lengths
    ]


def test_token_counts_handle_edge_case_rows(spark, encode):
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, "no id"),
        (4, "z" * 50_000),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, [*rows, (5, generate_text(1, 200_000))]), "token_steps"
    )
    counts_df = with_token_steps(docs_df).withColumn(
        "n", count_prefix_tokens(col("token_steps"))
    )
    actual = check_and_drop_conflicting_columns(counts_df)
    assert len(actual) == 7
    assert [row["n"] for row in actual] == [len(encode(row["text"])) for row in actual]
    assert with_token_steps(documents(spark, [])).collect() == []


def test_token_counts_on_sample_data(spark, small_dir, small_texts, encode):
    actual = sorted(token_counts(spark, small_dir).collect())
    counts_by_doc = {doc_id: len(encode(text)) for doc_id, text in small_texts.items()}
    expected = [
        (doc_id, len(small_texts[doc_id].encode()), count, count > 1024)
        for doc_id, count in counts_by_doc.items()
    ]
    assert [row[:4] for row in actual] == expected


@given(st.lists(st.integers(1, 500), min_size=2, max_size=6), st.integers(3, 4))
def test_length_limited_prefix_code_is_optimal(counts, max_bits):
    candidates = itertools.product(range(1, max_bits + 1), repeat=len(counts))
    valid_lengths = np.array(
        [
            candidate
            for candidate in candidates
            if sum(0.5**length for length in candidate) <= 1
        ]
    )
    lengths = code_lengths(np.array(counts), max_bits)
    assert lengths.tolist() in valid_lengths.tolist()
    assert lengths @ counts == (valid_lengths @ counts).min()


def test_non_binding_length_limit_matches_huffman_cost():
    counts = np.random.default_rng(0).integers(50, 5000, 300)
    heap, expected_bits = sorted(counts), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        expected_bits += merged
    assert code_lengths(counts, 24) @ counts == expected_bits


@pytest.mark.parametrize(("n_ids", "max_bits"), [(1, 1), (2, 8), (40, 6), (40, 24)])
def test_blocks_decode_independently(n_ids, max_bits):
    token_ids = np.random.default_rng(0).integers(0, n_ids, 70_001)
    code = CanonicalCode(code_lengths(2 ** np.arange(n_ids), max_bits))
    payload, checkpoints = code.encode(token_ids, 300)
    encoded = np.frombuffer(payload, np.uint8)
    assert np.array_equal(
        code.decode(encoded, checkpoints, 300)[: len(token_ids)], token_ids
    )
    assert np.array_equal(
        code.decode(encoded, checkpoints[[220]], 300), token_ids[66_000:66_300]
    )


def test_token_files_round_trip_edge_case_rows_in_order(spark, tmp_path, encode):
    rows = [(None, "no id"), (-1, None), (0, ""), (1, "twice"), (1, "twice")]
    rows += [(2, generate_text(0, 200_000))] + [
        (n, generate_text(n, 40)) for n in range(3, 60)
    ]
    docs_df = add_conflicting_columns(documents(spark, reversed(rows)), "ids", "start")
    output_dir = tmp_path / "a b"
    write_token_files(
        docs_df, str(output_dir), end_id=2, max_bits=12, block_size=64, file_size=500
    )

    actual = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    expected = [[*encode(text), 2] for _, text in rows]
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == expected
    assert [row.start for row in actual] == [
        0,
        *itertools.accumulate(map(len, expected[:-1])),
    ]

    token_stream = list(itertools.chain(*expected))
    files = [
        TokenFile.parse(path.read_bytes()) for path in sorted(output_dir.iterdir())
    ]
    assert len(files) > 8
    for file in files:
        assert file.read(1, 3).tolist() == token_stream[file.start + 1 : file.start + 3]
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(output_dir), end_id=2)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_token_files_handle_empty_input_and_null_text(spark, tmp_path, rows):
    write_token_files(documents(spark, rows), str(tmp_path / "tokens"), end_id=2)
    actual = read_token_files(spark, str(tmp_path / "tokens")).collect()
    assert actual == [(1, 0, 1, b"\2\0\0\0")] * len(rows)


def test_token_files_on_sample_data(spark, small_dir, small_texts, encode, tmp_path):
    expected, offset = [], 0
    for doc_id, text in small_texts.items():
        token_ids = np.array([*encode(text), 2], "<u4")
        expected.append(
            (doc_id, offset, len(token_ids), zlib.crc32(token_ids.tobytes()))
        )
        offset += len(token_ids)
    assert (
        sorted(token_files(spark, small_dir, str(tmp_path / "tokens")).collect())
        == expected
    )
    files = [
        TokenFile.parse(path.read_bytes())
        for path in Path(tmp_path, "tokens").iterdir()
    ]
    assert 8 * sum(len(file.payload) for file in files) < 11 * offset
