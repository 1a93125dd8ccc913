"""Binary codes for unit vectors using iterative quantisation (ITQ; Gong and Lazebnik, 2011).

Centred vectors are projected onto their principal components and rotated to minimise the distance
to the vertices of a hypercube. The signs then give balanced bits with low quantisation error.
Rotations from different random initialisations provide additional bits. Each code is split into
substrings, one key per hash table, so that similar vectors collide in at least one table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

_MAX_AXES = 128
_ITERATIONS = 30

# Target number of vectors per bucket, used to choose the key length.
_BUCKET_SIZE = 64

# Number of leading bits used for Hamming distances. Only these bits of a code are shuffled.
CODE_BITS = 256


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit an orthogonal matrix mapping ``points`` near their signs by alternating minimisation."""
    rotation, _ = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2))
    for _ in range(_ITERATIONS):
        u, _, vt = np.linalg.svd(points.T @ np.sign(points @ rotation))
        rotation = u @ vt
    return rotation


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise Hamming distances between two sets of codes (rows of 64-bit words)."""
    distances = np.zeros((len(left), len(right)), np.uint16)
    for left_words, right_words in zip(left.T, right.T):
        distances += np.bitwise_count(left_words[:, None] ^ right_words)
    return distances


def _generate_neighbors(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Generate one neighbor per vector at similarity ``cosine``, using directions in the sample."""
    directions = rng.permutation(sample) + rng.normal(scale=1e-6, size=sample.shape)
    directions -= sample * np.sum(directions * sample, axis=1, keepdims=True)
    directions /= np.maximum(np.linalg.norm(directions, axis=1, keepdims=True), 1e-12)
    return cosine * sample + math.sqrt(1 - cosine**2) * directions


@dataclass(frozen=True)
class Quantizer:
    """Encodes unit vectors as hash keys and codes; neighbors differ by at most ``radius`` bits."""

    mean: np.ndarray
    projection: np.ndarray
    key_bits: int
    n_tables: int
    radius: int = CODE_BITS

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_vectors: int, cosine: float, recall: float
    ) -> Quantizer:
        """Fit a quantizer on ``sample`` for an index of ``n_vectors`` vectors.

        Hash tables are sized to reach ``recall`` for pairs with a similarity of exactly ``cosine``.
        Recall is then measured on synthetic neighbors of the sample, and keys are shortened until
        the target is met. More similar pairs have higher recall.
        """
        rng = np.random.default_rng(0)
        mean = sample.mean(axis=0)
        centred = sample - mean
        principal_axes = np.linalg.eigh(centred.T @ centred).eigenvectors[
            :, -_MAX_AXES:
        ]
        key_bits = max(4, (n_vectors // _BUCKET_SIZE).bit_length())
        collision_prob = (1 - math.acos(cosine) / math.pi) ** key_bits
        n_tables = math.ceil(-math.log(1 - recall) / collision_prob)
        n_rotations = math.ceil(
            max(n_tables * key_bits, CODE_BITS) / principal_axes.shape[1]
        )
        rotations = [
            learn_rotation(centred @ principal_axes, rng) for _ in range(n_rotations)
        ]
        quantizer = cls(mean, principal_axes @ np.hstack(rotations), key_bits, n_tables)

        flipped_bits = quantizer.bits(sample) != quantizer.bits(
            _generate_neighbors(sample, cosine, rng)
        )
        while np.mean((quantizer.keys(flipped_bits) == 0).any(axis=1)) < recall:
            quantizer = replace(quantizer, key_bits=quantizer.key_bits - 1)
        distances = flipped_bits[:, :CODE_BITS].sum(axis=1)
        expected_distance = max(
            distances.mean(), CODE_BITS * math.acos(cosine) / math.pi
        )
        return replace(
            quantizer,
            radius=int(
                max(
                    distances.max(),
                    expected_distance + 4 * math.sqrt(expected_distance),
                )
            ),
        )

    def bits(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ self.projection > 0

    def keys(self, bits: np.ndarray) -> np.ndarray:
        """Return each vector's key for each hash table."""
        substrings = bits[:, : self.n_tables * self.key_bits]
        place_values = 1 << np.arange(self.key_bits)
        return (
            substrings.reshape(len(bits), self.n_tables, self.key_bits) @ place_values
        )
