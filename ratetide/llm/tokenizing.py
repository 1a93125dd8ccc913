"""Byte-level BPE tokenization of a corpus with a per-worker word cache.

Byte-level BPE never merges across word boundaries, so a text's tokens are the concatenation of its
words' tokens. A small set of words dominates a corpus, which makes caching several times faster
than tokenizing whole texts, with identical output.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections.abc import Callable
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from ratetide.llm.arrays import Ragged, iter_slices
from ratetide.llm.shipping import ship_library

DEFAULT_FILE = "byte_bpe_50k.json"

# Bytes of text per cache lookup, and the cache size that triggers eviction.
SLICE_BYTES = 4 << 20
_CACHE_BYTES = 48 << 20

_BYTES = [bytes([value]) for value in range(256)]
_IS_ALPHANUMERIC = np.array([byte.isalnum() for byte in _BYTES])
_IS_BREAK = np.array([byte in b" \n.," for byte in _BYTES])

WordFunction = Callable[[list[str]], list[bytes]]


def _word_offsets(texts: Ragged) -> np.ndarray:
    """Return word boundary offsets at which the tokenizer splits regardless of what follows.

    Boundaries fall before a space or newline that follows a visible character, and before a period
    or comma that follows a letter or digit.
    """
    data = texts.values
    positions = np.flatnonzero(_IS_BREAK[data[3:]]) + 3
    prev_byte = data[positions - 1]
    lead_byte = data[positions - 3]
    # Every non-ASCII whitespace character starts with one of these UTF-8 lead bytes.
    maybe_space = (data[positions - 2] == 0xC2) | (
        (lead_byte >= 0xE1) & (lead_byte <= 0xE3)
    )
    after_visible = (prev_byte > ord(" ")) & ~maybe_space
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = np.where(
        data[positions] <= ord(" "), after_visible, _IS_ALPHANUMERIC[prev_byte]
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _splits_at_words(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        model["type"] == "BPE"
        and not (
            model.get("dropout")
            or model.get("ignore_merges")
            or definition["normalizer"]
        )
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in definition["added_tokens"]
        )
        and not any(
            set(token["content"]) & set(" \n.,") for token in definition["added_tokens"]
        )
    )


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition, so executors do not need a local copy of the file."""

    checksum: str
    size: int
    definition: Broadcast = field(compare=False)

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> Vocabulary:
        """Load a byte-level BPE from JSON, by default ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        text = file.read_text("utf-8")
        definition = json.loads(text)
        if not _splits_at_words(definition):
            raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
        added_ids = (token["id"] for token in definition["added_tokens"])
        size = max([*definition["model"]["vocab"].values(), *added_ids]) + 1
        checksum = hashlib.sha256(text.encode()).hexdigest()
        ship_library(spark)
        return cls(checksum, size, spark.sparkContext.broadcast(text))

    @property
    def id_type(self) -> np.dtype:
        """The smallest dtype that can hold every token id."""
        return np.min_scalar_type(self.size - 1)

    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class WordCache:
    """Applies a word-level function to whole texts, caching the result for each word."""

    def __init__(self, compute: WordFunction):
        self._compute = compute
        self._words = self._results = pa.array([], pa.binary())

    def apply(self, texts: pa.Array) -> pa.Array:
        """Return the concatenated per-word results for each text."""
        text_bytes = Ragged.from_arrow(texts)
        offsets = _word_offsets(text_bytes)
        words = Ragged(text_bytes.values, offsets).to_arrow().dictionary_encode()
        results = Ragged.from_arrow(self._look_up(words.dictionary).take(words.indices))
        first_word_indices = np.searchsorted(offsets, text_bytes.offsets)
        return Ragged(results.values, results.offsets[first_word_indices]).to_arrow()

    def _look_up(self, words: pa.Array) -> pa.Array:
        query_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(query_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[query_indices[hits]] = hits
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        computed = pa.array(
            self._compute(misses.cast(pa.string()).to_pylist()), pa.binary()
        )
        self._words = pa.concat_arrays([self._words, misses])
        self._results = pa.concat_arrays([self._results, computed])
        results = self._results.take(cache_indices)
        if self._words.nbytes + self._results.nbytes > _CACHE_BYTES:
            self._words, self._results = words, results
        return results


@functools.lru_cache(maxsize=1)
def word_cache(
    vocabulary: Vocabulary, build: Callable[[Vocabulary], WordFunction]
) -> WordCache:
    """Return this worker's cache for the function created by ``build``, reused across tasks."""
    return WordCache(build(vocabulary))


def _word_encoder(vocabulary: Vocabulary) -> WordFunction:
    encode = vocabulary.tokenizer().encode
    id_type = vocabulary.id_type
    return lambda words: [
        np.array(encode(word, add_special_tokens=False).ids, id_type).tobytes()
        for word in words
    ]


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> Ragged:
    """Encode each text as token ids without adding special tokens."""
    return Ragged.from_arrow(
        word_cache(vocabulary, _word_encoder).apply(texts), vocabulary.id_type
    )


def token_length(text: Column, vocabulary: Vocabulary) -> Column:
    """Return the number of tokens in ``text``, or 0 if it is null."""

    @arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        lengths = np.zeros(len(texts), np.int64)
        for chunk in iter_slices(texts, SLICE_BYTES):
            lengths[chunk] = encode_texts(texts[chunk], vocabulary).lengths
        return pa.array(lengths)

    return count_tokens(text)
