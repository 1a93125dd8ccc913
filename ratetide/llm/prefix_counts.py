"""Compute the exact token count of every prefix of a text using dynamic programming.

Truncating a text changes how its end is tokenized, so prefix token counts cannot be derived from
the token offsets of the full text. However, a token sequence is the BPE encoding of its bytes if
and only if every adjacent pair is the encoding of its own bytes. Of the tokens ending at a given
byte, exactly one is therefore compatible with the last token of the preceding prefix, and a single
pass finds the last token and token count of every prefix.

Counts are delta-encoded as *steps*: one signed byte per character, holding the change in token
count caused by that character. Token budget queries use these deltas and need no tokenizer.
"""

from __future__ import annotations

import itertools
import operator
import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, substring
from tokenizers.models import Model

from ratetide.llm.arrays import Ragged, lengths_to_offsets, iter_slices
from ratetide.llm.tables import text_or_empty
from ratetide.llm.tokenizing import SLICE_BYTES, Vocabulary, word_cache

_NO_TOKEN = -1
_PAIR_CACHE_SIZE = 1 << 20

# Larger than any token id, and odd so that pair keys are well distributed in a hash table.
_PAIR_BASE = 2_654_435_761

# Matches most words: one pre-token of Latin letters with an optional one-byte token on either side.
_SIMPLE_WORD_PATTERN = re.compile("(\n(?! )|)( ?[A-Za-zÀ-ÖØ-öø-ſ]+)([.,]?)")

# Byte-level vocabularies map non-printable bytes to code points starting at 256.
_NON_PRINTABLE_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_TO_CODE_POINT = [
    256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]
_IS_UTF8_START_BYTE = bytes(byte & 0xC0 != 0x80 for byte in range(256))


def _delta_encode(counts: list[int]) -> bytes:
    return array("b", map(operator.sub, counts[1:], counts)).tobytes()


class _TokenPairCache(dict[int, bool]):
    """Caches whether a token pair is the BPE encoding of its bytes.

    Keys are ``left * _PAIR_BASE + right``.
    """

    def __init__(self, model: Model):
        self._model = model

    def __missing__(self, pair_key: int) -> bool:
        if len(self) >= _PAIR_CACHE_SIZE:
            self.clear()
        ids = [
            token_id
            for token_id in divmod(pair_key, _PAIR_BASE)
            if token_id != _NO_TOKEN
        ]
        encoded = self._model.tokenize("".join(map(self._model.id_to_token, ids)))
        return self.setdefault(pair_key, [token.id for token in encoded] == ids)


class PrefixCounter:
    """Computes token count deltas for words, which a ``WordCache`` concatenates for full texts."""

    def __init__(self, vocabulary: Vocabulary):
        tokenizer = vocabulary.tokenizer()
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        token_to_id = tokenizer.get_vocab(with_added_tokens=False)
        suffixes = (
            token[start:] for token in token_to_id for start in range(len(token))
        )
        self._ids = {suffix: token_to_id.get(suffix, _NO_TOKEN) for suffix in suffixes}
        special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        special_tokens.sort(key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._fits = _TokenPairCache(tokenizer.model)
        self._piece = ""
        self._last_tokens = [_NO_TOKEN]
        self._counts = [0]

    def __call__(self, words: list[str]) -> list[bytes]:
        # Sort so that consecutive words can reuse the DP table for their common prefix.
        deltas_by_word = {word: self._steps(word) for word in sorted(words)}
        return [deltas_by_word[word] for word in words]

    def _steps(self, word: str) -> bytes:
        if match := _SIMPLE_WORD_PATTERN.fullmatch(word):
            prefix, piece, suffix = match.groups()
            deltas = _delta_encode(self._character_counts(piece))
            return b"\1" * len(prefix) + deltas + b"\1" * len(suffix)
        return _delta_encode(self._word_counts(word))

    def _piece_counts(self, piece: str) -> list[int]:
        """Return token counts after 0, 1, 2, ... bytes of a pre-token (no merge boundaries)."""
        common_length = min(len(piece), len(self._piece))
        while not piece.startswith(self._piece[:common_length]):
            common_length -= 1
        last_tokens = self._last_tokens[: common_length + 1]
        counts = self._counts[: common_length + 1]
        self._piece, self._last_tokens, self._counts = piece, last_tokens, counts
        ids, is_valid_pair = self._ids, self._fits
        for end in range(common_length + 1, len(piece) + 1):
            for start in range(end - 1, -1, -1):
                token = ids[piece[start:end]]
                if (
                    token != _NO_TOKEN
                    and is_valid_pair[last_tokens[start] * _PAIR_BASE + token]
                ):
                    break
            last_tokens.append(token)
            counts.append(counts[start] + 1)
        return counts

    def _character_counts(self, piece: str) -> list[int]:
        """Return token counts after 0, 1, 2, ... characters of a pre-token."""
        data = piece.encode()
        counts = self._piece_counts(
            data.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
        )
        if len(data) == len(piece):
            return counts
        return [
            *itertools.compress(counts, data.translate(_IS_UTF8_START_BYTE)),
            counts[-1],
        ]

    def _plain_counts(self, text: str) -> list[int]:
        """Return token counts after 0, 1, 2, ... characters of a text without special tokens."""
        counts, total, previous_start, previous_total = [0], 0, 0, 0
        for _, (start, end) in self._split(text):
            piece_counts = self._character_counts(text[start:end])
            counts += [total + count for count in piece_counts[1:]]
            # Truncation changes pre-tokenization in two cases: a trailing space merges with the
            # preceding whitespace, and an incomplete contraction ('l from 'll) is split in two.
            if start and text[start - 1 : start + 1].isspace():
                counts[start + 1] = previous_total + self._count(
                    text[previous_start : start + 1]
                )
            elif text[start] == "'" and end - start == 3:
                counts[start + 2] = total + self._count(text[start : start + 2])
            previous_start, previous_total, total = (
                start,
                total,
                total + piece_counts[-1],
            )
        return counts

    def _count(self, text: str) -> int:
        return sum(self._piece_counts(piece)[-1] for piece, _ in self._split(text))

    def _word_counts(self, word: str) -> list[int]:
        """Extend ``_plain_counts`` to special tokens, treating incomplete ones as plain text."""
        counts, start = [0], 0
        for match in self._special.finditer(word):
            total = counts.pop()
            counts += [
                total + n for n in self._plain_counts(word[start : match.end() - 1])
            ]
            counts.append(counts[match.start()] + 1)
            start = match.end()
        total = counts.pop()
        return counts + [total + n for n in self._plain_counts(word[start:])]


def with_token_steps(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``token_steps`` for use by ``count_prefix_tokens`` and ``longest_prefix_within_budget``.

    Counts match tokenizing each prefix on its own without adding special tokens. A special token
    that appears in the text counts as one token. Null and empty texts have no deltas, and long
    texts are never truncated. Rows are processed independently, with no deduplication or shuffle.
    """
    vocabulary = Vocabulary.load(docs.sparkSession, tokenizer_path)

    @arrow_udf("binary")
    def compute_token_deltas(texts: pa.Array) -> pa.Array:
        cache = word_cache(vocabulary, PrefixCounter)
        return pa.concat_arrays(
            [cache.apply(texts[batch]) for batch in iter_slices(texts, SLICE_BYTES)]
        )

    return docs.withColumn("token_steps", compute_token_deltas(text_or_empty()))


def count_prefix_tokens(token_steps: Column, n_chars: Column | None = None) -> Column:
    """Count the tokens in the first ``n_chars`` characters, or in the full text by default."""

    @arrow_udf("long")
    def sum_steps(column: pa.Array) -> pa.Array:
        deltas = Ragged.from_arrow(column, np.int8)
        return pa.array([deltas[row].sum() for row in range(len(deltas))], pa.int64())

    return sum_steps(
        token_steps if n_chars is None else substring(token_steps, lit(1), n_chars)
    )


def longest_prefix_within_budget(token_steps: Column, budget: int) -> Column:
    """Find the longest prefix, possibly empty, with at most ``budget`` tokens.

    Returns a struct of the text's ``n_tokens`` and the prefix's ``fit_chars`` and ``fit_tokens``.
    Token counts are not monotonic, so the search continues past the first prefix over budget.
    """

    @arrow_udf("struct<n_tokens: long, fit_chars: long, fit_tokens: long>")
    def find_longest_prefix(column: pa.Array) -> pa.Array:
        deltas = Ragged.from_arrow(column, np.int8)
        results = np.zeros((3, len(deltas)), np.int64)
        for row in range(len(deltas)):
            counts = lengths_to_offsets(deltas[row])
            prefix_length = np.flatnonzero(counts <= max(budget, 0))[-1]
            results[:, row] = counts[-1], prefix_length, counts[prefix_length]
        return pa.StructArray.from_arrays(
            list(results), ["n_tokens", "fit_chars", "fit_tokens"]
        )

    return find_longest_prefix(token_steps)
