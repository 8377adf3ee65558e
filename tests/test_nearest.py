"""Nearest vectors against a comparison of all with all."""

import numpy as np
import pytest

from tessera.operators import nearest


def _check(got, vectors, k, least):
    """Similarities are exact, and the given share of rows is as near as the true k-th."""
    ids = np.array([i for i, _ in vectors])
    units = np.array([np.array(v) / np.abs(v).max() for _, v in vectors])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    row_of = {i: r for r, i in enumerate(ids)}
    lists = {}
    for r in sorted(got, key=lambda r: (r.id, r.rank)):
        lists.setdefault(r.id, []).append((r.neighbour, r.similarity))
        assert r.rank == len(lists[r.id])
    assert set(lists) == (set(ids) if len(ids) > 1 else set())
    near_enough = 0
    for i, found in lists.items():
        similarity = units @ units[row_of[i]]
        true = np.sort(np.delete(similarity, row_of[i]))[::-1][:k]
        assert len(found) == len(true) == len({n for n, _ in found} - {i})
        assert [s for _, s in found] == sorted((s for _, s in found), reverse=True)
        assert [s for _, s in found] == pytest.approx([similarity[row_of[n]] for n, _ in found], abs=1e-5)
        near_enough += sum(s >= true[-1] - 1e-6 for _, s in found)
    assert near_enough >= least * len(got)


def test_odd_vectors_copies_and_lengths(spark):
    rng = np.random.default_rng(1)
    flat = [(i, rng.normal(size=3).tolist()) for i in range(40)]
    flat += [(100 + i, [2.0 ** (i % 5), 0.0, 0.0]) for i in range(30)]  # one direction, thirty times
    flat += [(200 + i, [1e200 * (i + 1), -1e200, 5e199]) for i in range(3)]
    small = [(300 + i, [1.0, float(i)]) for i in range(4)]
    none = [(400, None), (401, []), (402, [0.0, 0.0, 0.0]), (403, [1.0, None, 2.0]), (404, [float("nan"), 1.0, 1.0]),
            (405, [float("inf"), 1.0, 1.0])]
    alone = [(500, [1.0] * 7)]
    df = spark.createDataFrame(flat + small + none + alone, "id long, v array<double>").repartition(5)
    got = nearest.nearest_neighbours(spark, df, "id", "v", k=5).collect()
    assert {r.id for r in got} == {i for i, _ in flat + small}
    _check([r for r in got if r.id < 300], flat, 5, 1)
    _check([r for r in got if r.id >= 300], small, 5, 1)
    assert not nearest.nearest_neighbours(spark, df.limit(0), "id", "v").collect()


@pytest.mark.parametrize("groups", [0, 30])
def test_search_over_many_cells(spark, monkeypatch, groups):
    monkeypatch.setattr(nearest, "BLOCK", 64)
    rng = np.random.default_rng(2)
    points = rng.normal(size=(1500, 16))
    if groups:
        points = rng.normal(size=(groups, 16))[rng.integers(0, groups, 1500)] + 0.1 * points
    vectors = [(i, p.tolist()) for i, p in enumerate(points)]
    df = spark.createDataFrame(vectors, "id long, v array<double>")
    _check(nearest.nearest_neighbours(spark, df, "id", "v").collect(), vectors, 10, 0.9)
