import numpy as np
import pyarrow as pa
import pytest

from ratetide.llm.binary_codes import Quantizer, learn_rotation
from ratetide.llm.embeddings import link_embeddings
from tests.llm.corpus import (
    brute_force_components,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(
    vectors: np.ndarray, cosines: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * np.sum(orthogonal * vectors, axis=1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal


def link(spark, vectors: np.ndarray, **options) -> tuple[pa.Table, np.ndarray]:
    """Return the ``link_embeddings`` result and the ground-truth adjacency matrix."""
    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})
    result = (
        link_embeddings(spark.createDataFrame(table), **options)
        .toArrow()
        .sort_by("vec_id")
    )
    return result, (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    ) & ~np.eye(len(vectors), dtype=bool)


def test_rotation_reduces_quantization_error_and_bits_are_balanced():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(2000, 16)) * np.linspace(0.1, 3, 16)
    rotation = learn_rotation(points, rng)
    random_rotation, _ = np.linalg.qr(rng.normal(size=(16, 16)))
    assert rotation.T @ rotation == pytest.approx(np.eye(16))
    assert np.abs(points @ rotation).sum() > np.abs(points @ random_rotation).sum()
    sample = normalize_vectors(points + 1)
    bit_means = Quantizer.fit(sample, 2000, 0.9, 0.99).bits(sample).mean(axis=0)
    assert np.abs(bit_means - 0.5).max() < 0.1


@pytest.mark.parametrize(("length", "offset"), [(64, 0.0), (200, 1.0)])
def test_links_pairs_just_above_threshold_and_none_below(spark, length, offset):
    rng = np.random.default_rng(1)
    base_vectors = normalize_vectors(rng.normal(size=(1500, length)) + offset)
    neighbors = rotate_vectors(
        base_vectors, rng.uniform(0.89, 0.92, len(base_vectors)), rng
    )
    result, adjacency = link(
        spark, np.vstack([base_vectors, 7 * neighbors]), sample_size=1000
    )
    assert (result["n_links"].to_numpy() <= adjacency.sum(axis=1)).all()
    assert result["n_links"].to_numpy().sum() >= 0.97 * adjacency.sum() > 1500


def test_tiled_skewed_bucket_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    centers = normalize_vectors(rng.normal(size=(150, 32)))
    neighbors = rotate_vectors(centers[[0] * 100 + [1] * 9], np.full(109, 0.995), rng)
    result, adjacency = link(
        spark, np.vstack([neighbors, centers, neighbors[:30]]), chunk_rows=16
    )
    expected = brute_force_components(
        len(adjacency), lambda left, right: adjacency[left, right]
    )
    assert result["n_links"].to_pylist() == adjacency.sum(axis=1).tolist()
    assert result["component_id"].to_pylist() == expected
    assert result["kept"].to_pylist() == [
        component_id == vec_id for vec_id, component_id in enumerate(expected)
    ]


def test_edge_case_rows(spark):
    isolated_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [1.0, np.inf],
    ]
    isolated_vectors += [[-1.0, -2.0], [1.0, 2.0, 0.0], [5.0]]
    linked_rows = [(20, [1.0, 2.0]), (20, [1.0, 2.0]), (21, [1e200, 2e200])]
    linked_rows += [(None, [1e-200, 2.1e-200])]
    df = add_conflicting_columns(
        spark.createDataFrame([*enumerate(isolated_vectors), *linked_rows], SCHEMA),
        "n_links",
    )
    actual = [
        (row["vec_id"], row["n_links"], row["component_id"], row["kept"])
        for row in check_and_drop_conflicting_columns(link_embeddings(df))
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in range(len(isolated_vectors))]
    expected += [(vec_id, 3, 20, vec_id == 20) for vec_id, _ in linked_rows]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_empty_input(spark):
    assert link_embeddings(spark.createDataFrame([], SCHEMA)).collect() == []
