"""Links between embeddings against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from nowcast.llm import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, node string, n_links string"


def made_up_vectors() -> list[tuple]:
    """A large group of near copies, a spread-out group, a chain, exact copies and odd rows."""
    random = np.random.default_rng(5)
    centre, spread = random.normal(size=(2, 24))
    vectors = [centre + 0.1 * random.normal(size=24) for _ in range(40)]
    vectors += [spread + 0.35 * random.normal(size=24) for _ in range(40)]
    vectors += [np.r_[np.cos(0.3 * k), np.sin(0.3 * k), np.zeros(22)] for k in range(6)]
    vectors += [vectors[0], vectors[0], 3 * vectors[1], random.normal(size=24), random.normal(size=24)]
    rows = [(100 - i, v.astype(np.float32).tolist(), i % 19 == 7, "x", "y") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 24, [None] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [1.0, 2.0], [2.0, 4.0]]
    rows += [(200 + i, v, 0, None, None) for i, v in enumerate(odd)]
    rows += [(300, rows[0][1], None, None, None), (301, rows[0][1], None, None, None), rows[3], rows[3]]
    return [(i, v, None if label is None else int(label), a, b) for i, v, label, a, b in rows]


def all_pairs(rows: list[tuple]) -> list[tuple[int, int, int]]:
    units = []
    for _, vector, label, *_ in rows:
        x = np.array([np.nan if c is None else c for c in vector or []])
        sound = label is not None and len(x) > 0 and np.isfinite(x).all() and x.any()
        units.append(x / np.linalg.norm(x) if sound else None)
    linked = [
        {j for j, b in enumerate(units) if i != j and a is not None and b is not None and len(a) == len(b) and rows[i][2] == rows[j][2] and a @ b >= 0.93}
        for i, a in enumerate(units)
    ]
    least = [row[0] for row in rows]
    for _ in rows:
        least = [min([least[i], *(least[j] for j in linked[i])]) for i in range(len(rows))]
    return sorted((row[0], len(linked[i]), least[i]) for i, row in enumerate(rows))


@pytest.mark.parametrize("slice_size", [7, 1_000])
def test_links_equal_all_pairs(spark, monkeypatch, slice_size):
    monkeypatch.setattr(near_vectors, "SLICE", slice_size)
    rows = made_up_vectors()
    found = near_vectors.link_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == all_pairs(rows)


def test_no_vectors(spark):
    assert near_vectors.link_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_lattice_points_are_the_nearest():
    x = np.random.default_rng(1).uniform(-2, 2, size=(200, 8))
    points = near_vectors.lattice_points(x)
    distance = np.linalg.norm(x[:, None] - points, axis=2)
    around = np.linalg.norm(x[:, None] - (points[:, :1] + near_vectors.lattice_steps()), axis=2)
    assert (distance[:, 0] <= around.min(axis=1)).all()
    assert np.allclose(distance[:, 1], around.min(axis=1))


def test_vectors_at_the_threshold_share_a_cell():
    random = np.random.default_rng(2)
    a, b = random.normal(size=(2, 2_000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.93 * a + np.sqrt(1 - 0.93**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    kind = np.zeros(2_000, dtype=np.int64)
    pairs = zip(near_vectors.cells(a, kind), near_vectors.cells(b, kind))
    assert np.mean([np.isin(x, y).any() for x, y in pairs]) > 0.99
