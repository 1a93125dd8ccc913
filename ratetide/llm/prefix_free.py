"""Suffix sorting using prefix-free parsing (Boucher et al., 2019).

A *trigger* is a short byte window whose rolling hash exceeds a threshold. A *phrase* runs from the
start of one trigger to the end of the next, so identical passages yield identical phrases
regardless of position. The distinct phrases form the *dictionary*, and their sequence in the text
is the *parse*.

Every suffix of a text starts with a phrase suffix. That phrase suffix ends at its only trigger, so
it is not a proper prefix of any other. Text suffixes can therefore be ordered by the rank of their
phrase suffix in the dictionary's suffix array, with ties broken by the rank of the following
phrases in the parse's suffix array. For repetitive text, both arrays are far shorter than the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc

from ratetide.llm.arrays import Ragged, concat_ranges, extract_substrings
from ratetide.llm.hashing import Spans

TRIGGER_BYTES = 8

# Average number of windows per trigger.
TRIGGER_SPACING = 24

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def parse(texts: Ragged) -> Spans:
    """Split each text into phrases, with the first and last extending to the text boundaries."""
    n_windows = max(0, len(texts.values) - TRIGGER_BYTES + 1)
    # Reading a window as an integer gives its base-256 rolling hash; multiplying mixes the bits.
    windows = np.ndarray(n_windows, "<u8", texts.values, strides=(1,))
    is_start = np.zeros(len(texts.values) + 1, bool)
    is_start[:n_windows] = (
        windows * _HASH_MULTIPLIER > (1 << 64) - (1 << 64) // TRIGGER_SPACING
    )
    tail_lengths = np.minimum(texts.lengths, TRIGGER_BYTES - 1)
    is_start[concat_ranges(texts.offsets[1:] - tail_lengths, tail_lengths)] = False
    is_start[texts.offsets] = True
    starts = np.flatnonzero(is_start[:-1])
    is_nonempty = texts.lengths > 0
    offsets = np.searchsorted(starts, texts.offsets)
    ends = np.roll(starts, -1) + TRIGGER_BYTES
    ends[offsets[1:][is_nonempty] - 1] = texts.offsets[1:][is_nonempty]
    return Spans(texts.values, starts, ends, offsets)


def suffix_ranks(rows: Ragged) -> np.ndarray:
    """Return the 1-based dense rank of each suffix, where suffixes end at their row boundary.

    Uses a variant of prefix doubling that packs as many ranks as fit into each 63-bit sort key.
    """
    ranks = rows.values.astype(np.int64) + 1
    suffix_lengths = np.repeat(rows.offsets[1:], rows.lengths) - np.arange(len(ranks))
    prefix_length, n_classes = 1, 0
    while True:
        rank_bits = int(ranks.max()).bit_length()
        keys = ranks.copy()
        for shift in range(
            prefix_length, prefix_length * (63 // rank_bits), prefix_length
        ):
            keys <<= rank_bits
            keys[:-shift] |= ranks[shift:] * (suffix_lengths[:-shift] > shift)
        classes, class_ids = np.unique(keys, return_inverse=True)
        ranks = class_ids + 1
        prefix_length = prefix_length * (63 // rank_bits)
        if (
            len(classes) in (n_classes, len(ranks))
            or prefix_length >= suffix_lengths.max()
        ):
            return ranks
        n_classes = len(classes)


def suffix_array(texts: Ragged, positions: np.ndarray) -> np.ndarray:
    """Sort ``positions`` in ``texts.values`` by the suffix from each to the end of its text."""
    phrases = parse(texts)
    encoded = extract_substrings(
        phrases.data, phrases.starts, phrases.ends
    ).dictionary_encode()
    phrase_ids = encoded.indices.to_numpy()
    phrase_indices = np.searchsorted(phrases.starts, positions, "right") - 1

    is_referenced = np.zeros(len(encoded.dictionary), bool)
    is_referenced[phrase_ids[phrase_indices]] = True
    dictionary = Ragged.from_arrow(encoded.dictionary.filter(is_referenced))
    entry_offsets = dictionary.offsets[
        (np.cumsum(is_referenced) - 1)[phrase_ids[phrase_indices]]
    ]
    phrase_suffix_ranks = suffix_ranks(dictionary)[
        entry_offsets + positions - phrases.starts[phrase_indices]
    ]

    ranked_parse = Ragged(
        pc.rank(encoded.dictionary).to_numpy()[phrase_ids], phrases.offsets
    )
    parse_suffix_ranks = np.append(suffix_ranks(ranked_parse), 0)
    parse_suffix_ranks[phrases.offsets] = 0
    return positions[
        np.argsort(phrase_suffix_ranks << 32 | parse_suffix_ranks[phrase_indices + 1])
    ]
