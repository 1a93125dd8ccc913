"""Vectorized tokenization and hashing of words, characters and shingles."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratetide.llm.arrays import Ragged, lengths_to_offsets, concat_ranges, run_offsets

WHITE_SPACE = b" \t\n\r\v\f"

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SHORT_BASE = _BASE >> 32


class Spans(NamedTuple):
    """Index ranges into ``data``. Row ``i`` contains spans ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def _power_tables(base: int, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables where ``high[e >> 10] * low[e & 1023]`` is ``base ** (e + 1025)``."""
    high = np.full((limit >> 10) + 1, pow(base, 1024, 1 << 64), np.uint64).cumprod()
    return high, np.full(1024, base, np.uint64).cumprod()


def span_hashes(spans: Spans) -> Ragged:
    """Hash each span using differences of polynomial prefix hashes."""
    data, starts, ends, offsets = spans
    prefixes = np.multiply.outer(*_power_tables(_BASE, len(data))).ravel()[
        : len(data) + 1
    ]
    prefixes[1:] *= data
    np.cumsum(prefixes, out=prefixes)
    high, low = _power_tables(_INVERSE, len(data))
    hashes = (
        (prefixes[ends] - prefixes[starts]) * high[starts >> 10] * low[starts & 1023]
    )
    return Ragged(mix64(hashes * _BASE + (ends - starts).astype(np.uint64)), offsets)


def _rolling_hashes(
    values: np.ndarray, width: int, base: np.unsignedinteger
) -> np.ndarray:
    hashes = values[: max(0, len(values) - width + 1)].astype(base.dtype) + 1
    for offset in range(1, width):
        hashes *= base
        hashes += values[offset : offset + len(hashes)]
    return hashes


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return the rolling hash of each window of ``width`` values, indexed by start position."""
    return mix64(_rolling_hashes(values, width, np.uint64(_BASE)))


def short_window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Like ``window_hashes``, but 32-bit: much cheaper and sufficient for candidate generation."""
    hashes = _rolling_hashes(values, width, np.uint32(_SHORT_BASE))
    # Multipliers and shifts from the MurmurHash3 finalizer.
    for multiplier, shift in ((0x85EBCA6B, 13), (0xC2B2AE35, 16)):
        hashes *= multiplier
        hashes ^= hashes >> shift
    return hashes


def shingle_hashes(
    rows: Ragged,
    width: int,
    hash_fn: Callable[[np.ndarray, int], np.ndarray] = window_hashes,
) -> Ragged:
    """Hash each row's shingles of ``width`` values. Shorter rows are padded to one shingle."""
    pad_lengths = np.maximum(width - rows.lengths, 0)
    if pad_lengths.any():
        pad_value = np.iinfo(rows.values.dtype).max
        padded = np.insert(
            rows.values, np.repeat(rows.offsets[1:], pad_lengths), pad_value
        )
        rows = Ragged(padded, lengths_to_offsets(rows.lengths + pad_lengths))
    row_starts = rows.offsets[1:-1]
    cross_row_windows = concat_ranges(
        row_starts - width + 1, np.full(len(row_starts), width - 1)
    )
    hashes = np.delete(hash_fn(rows.values, width), cross_row_windows)
    return Ragged(hashes, lengths_to_offsets(rows.lengths - width + 1))


def distinct_in_rows(rows: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return each row's distinct values in ascending order, with their counts in that row."""
    sorted_rows = rows.with_values(rows.values.copy())
    for i in range(len(sorted_rows)):
        sorted_rows[i].sort()
    runs = run_offsets(sorted_rows.values, sorted_rows.owners())
    return Ragged(
        sorted_rows.values[runs[:-1]], np.searchsorted(runs, rows.offsets)
    ), np.diff(runs)


def split_lowercase_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Spans:
    """Lowercase each text and split it into word spans on the bytes in ``separators``."""
    text = Ragged.from_arrow(pc.utf8_lower(texts))
    in_word = np.isin(np.arange(256), list(separators), invert=True)[text.values]
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Spans(text.values, starts, ends, np.searchsorted(starts, text.offsets))


def lowercase_code_points(texts: pa.Array) -> Ragged:
    """Lowercase each text and return its Unicode code points."""
    lowercased = pc.utf8_lower(texts)
    utf32 = Ragged.from_arrow(lowercased).values.tobytes().decode().encode("utf-32-le")
    return Ragged(
        np.frombuffer(utf32, "<u4"),
        lengths_to_offsets(pc.utf8_length(lowercased).to_numpy()),
    )
