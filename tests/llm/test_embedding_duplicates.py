"""Links between near-equal vectors against all pairs; the vectors are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from edgecost.llm import embedding_duplicates as search

SCHEMA = "vec_id long, embedding array<float>, label int, component_id string, node int"


def _all_pairs(rows, similarity):
    """(n_links, component_id) of each row by comparing each with each."""

    def unit(v):
        v = np.array([np.nan if c is None else c for c in v or []], float)
        return v / np.linalg.norm(v) if len(v) and np.isfinite(v).all() and v.any() else None

    units = [None if i is None or label is None else unit(v) for i, v, label, *_ in rows]
    near = np.zeros((len(rows), len(rows)), bool)
    for a, x in enumerate(units):
        for b, y in enumerate(units):
            if a != b and x is not None and y is not None and rows[a][2] == rows[b][2] and len(x) == len(y):
                near[a, b] = x @ y >= similarity
    component = [r[0] for r in rows]
    for _ in rows:
        component = [min([c, *(component[j] for j in np.flatnonzero(n))]) if n.any() else c for c, n in zip(component, near, strict=True)]
    return near.sum(1), component


def _rows(seed):
    rng = np.random.default_rng(seed)
    rows = []
    for center in range(40):
        base = np.float32(rng.normal(size=(16, 24, 5)[center % 3]))
        for _ in range(rng.integers(1, 12)):
            near = np.float32(base + rng.normal(size=len(base)) * 0.13)
            rows.append((near if rng.random() < 0.8 else base).tolist())
    rows = [(int(i), v, int(rng.integers(0, 2)), "mine", 0) for i, v in zip(rng.permutation(len(rows)), rows, strict=True)]
    odd = [None, [], [0.0] * 16, [float("nan"), 1.0], [float("inf"), 1.0], [None, 1.0], [1e-30] * 3, [1e30] * 3]
    rows += [(1000 + i, v, 1, None, 0) for i, v in enumerate(odd)]
    return rows + [(2000, rows[0][1], None, None, 0), (None, rows[0][1], 1, None, 0), (2**60 + 1, rows[0][1], rows[0][2], None, 0), rows[3], rows[3]]


@pytest.mark.parametrize("tile", [4, 1024])
def test_links_equal_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(search, "TILE", tile)
    rows = _rows(tile)
    links, component = _all_pairs(rows, 0.98)
    got = search.near_equal_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), recall=0.999999).collect()
    wanted = [(r[0], int(n), c, r[0] == c) for r, n, c in zip(rows, links, component, strict=True)]
    assert sorted(map(tuple, got), key=str) == sorted(wanted, key=str)
    assert sum(links > 0) > 100


def test_recall_at_the_least_similarity(spark):
    rng = np.random.default_rng(5)
    x, z = rng.normal(size=(2, 2000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    z -= (x * z).sum(1, keepdims=True) * x
    y = 0.9801 * x + np.sqrt(1 - 0.9801**2) * z / np.linalg.norm(z, axis=1, keepdims=True)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(np.concatenate([x, y]))]
    found = search.near_equal_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert found.where("n_links = 1").count() >= 0.99 * len(rows)


def test_empty_table(spark):
    assert search.near_equal_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_hadamard_transform_keeps_lengths():
    x = np.random.default_rng(0).normal(size=(3, 8))
    turned = search.hadamard(x)
    np.testing.assert_allclose(np.linalg.norm(turned, axis=1), np.sqrt(8) * np.linalg.norm(x, axis=1))
    np.testing.assert_allclose(search.hadamard(turned), 8 * x)
