"""Length-limited canonical Huffman coding for independently decodable blocks of ids."""

from __future__ import annotations

import numpy as np

from ratetide.llm.arrays import lengths_to_offsets

# A code must fit in the decoder's 32-bit read window at any bit offset within a byte.
MAX_BITS = 24

_IDS_PER_BATCH = 1 << 16


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal prefix code lengths of at most ``max_bits`` using package-merge.

    Ids with a count of 0 are not assigned a code and have length 0.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(f"cannot code {len(used_ids)} ids in at most {max_bits} bits")
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    merged, levels = counts[:0], []
    for _ in range(max_bits):
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        weights = np.concatenate([counts[used_ids], packages])
        order = np.argsort(weights, kind="stable")
        merged = weights[order]
        levels.append(order < len(used_ids))

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(1, 2 * len(used_ids) - 2)
    for is_leaf in reversed(levels):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class CanonicalCode:
    """Canonical Huffman code built from ``lengths``, ordered by code length and then by id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self._width = int(lengths.max())
        used_ids = np.flatnonzero(lengths)
        used_ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        slot_counts = 1 << (self._width - lengths[used_ids].astype(np.int64))
        # Codes are stored left-aligned in 64 bits.
        self._codes = np.zeros(len(lengths), np.uint64)
        self._codes[used_ids] = lengths_to_offsets(slot_counts)[:-1].astype(
            np.uint64
        ) << np.uint64(64 - self._width)
        # Decoding table: maps the lookahead bits to the id whose code is their prefix.
        self._table = np.repeat(used_ids.astype(np.uint32), slot_counts)

    def encode(self, ids: np.ndarray, block_size: int) -> tuple[bytes, np.ndarray]:
        """Encode ``ids`` MSB first, returning the payload and the bit offset of each block."""
        bit_lengths = self.lengths[ids]
        words = np.zeros(int(bit_lengths.sum(dtype=np.int64)) // 32 + 2, np.uint32)
        checkpoints, bit_offset = [], 0
        for batch_start in range(0, len(ids), _IDS_PER_BATCH):
            batch = slice(batch_start, batch_start + _IDS_PER_BATCH)
            offsets = bit_offset + lengths_to_offsets(bit_lengths[batch])
            starts, bit_offset = offsets[:-1], offsets[-1]
            checkpoints.append(starts[-batch_start % block_size :: block_size].copy())
            # A code may cross from its first 32-bit word into the next.
            shifted = self._codes[ids[batch]] >> (starts & 31).astype(np.uint64)
            word_indices = np.arange(starts[0] >> 5, (starts[-1] >> 5) + 1)
            word_pairs = np.bitwise_or.reduceat(
                shifted, np.searchsorted(starts, word_indices << 5)
            )
            words[word_indices] |= (word_pairs >> np.uint64(32)).astype(np.uint32)
            words[word_indices + 1] |= word_pairs.astype(np.uint32)
        return words.astype(">u4").tobytes(), np.concatenate(checkpoints)

    def decode(
        self, payload: np.ndarray, checkpoints: np.ndarray, block_size: int
    ) -> np.ndarray:
        """Decode the blocks at the bit offsets in ``checkpoints``, vectorized across blocks.

        A partial final block is padded with arbitrary ids.
        """
        windows = np.ndarray(len(payload) - 3, ">u4", payload, strides=(1,))
        ids = np.empty((block_size, len(checkpoints)), np.uint32)
        bit_offsets = checkpoints.astype(np.int64)
        for step_ids in ids:
            lookahead = windows[np.minimum(bit_offsets >> 3, len(windows) - 1)] << (
                bit_offsets & 7
            )
            step_ids[:] = self._table[(lookahead & 0xFFFFFFFF) >> (32 - self._width)]
            bit_offsets += self.lengths[step_ids]
        return ids.T.ravel()
