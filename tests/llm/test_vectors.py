"""Whitening and neighbour search against direct computation over made-up vectors."""

import numpy as np
import pytest

from dropledger.llm.neighbours import nearest_neighbours
from dropledger.llm.whitening import products, whitened

SCHEMA = "vec_id long, embedding array<float>, label int, id string, x int"


def made(n, d=6, seed=3):
    """Vectors of a few loose groups, with copies and odd rows."""
    rng = np.random.default_rng(seed)
    points = (rng.normal(size=(5, d))[rng.integers(0, 5, n)] * 2 + rng.normal(size=(n, d)) * np.arange(1, d + 1)).astype(np.float32)
    points[n // 2:n // 2 + n // 10] = points[0]
    rows = [(i, p.tolist(), 0, "own", 1) for i, p in enumerate(points)]
    odd = [None, [], [1.0], [None] * d, [float("nan")] * d, [1.0] * (d - 1) + [float("inf")]]
    return rows + [(n + i, v, None, None, None) for i, v in enumerate(odd)]


def test_products_are_exact():
    rng = np.random.default_rng(1)
    for n, most in ((1, 5), (63, 1), (64, 300), (200, 1 << 40)):
        x = rng.integers(-most, most, (n, 5)) + 7
        sums, both = products(x)
        exact = x.astype(object)
        assert (sums == exact.sum(axis=0)).all() and (both == exact.T @ exact).all()


def test_whitening(spark):
    rows = made(400)
    x = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v, label, *_ in rows if label == 0}
    points = np.unique(np.array(list(x.values())), axis=0)
    n, total, values = len(points), points.sum(axis=0), np.linalg.eigvalsh(np.cov(points.T, bias=True))[::-1]
    got = whitened(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 4 * len(x) and {r["component"] for r in got} == {1, 2, 3, 4}
    table = np.zeros((len(x), 4))
    for r in got:
        assert r["n"] == n and r["deviation"] == int(((n * x[r["vec_id"]] - total) ** 2).sum()) and r["identity_error"] < 1e-9
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / values.sum())
        table[r["vec_id"], r["component"] - 1] = r["whitened"]
    first = np.unique(np.array(list(x.values())), axis=0, return_index=True)[1]
    assert np.allclose(np.cov(table[first].T, bias=True), np.eye(4), atol=1e-9)


def test_whitening_of_little(spark):
    one = whitened(spark.createDataFrame([(1, [0.5, 0.25], 0, "", 0), (1, [0.5, 0.25], 0, "", 0)], SCHEMA)).collect()
    assert [(r["component"], r["n"], r["deviation"], r["whitened"], r["explained"]) for r in sorted(one)] == [(1, 1, 0, None, 0.0)] * 2 + [(2, 1, 0, None, 0.0)] * 2
    assert whitened(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitened(spark.createDataFrame([(1, None, 0, "", 0)], SCHEMA)).count() == 0


def brute(rows, asked, count):
    """Nearest by comparing all; ids of equal distance ascending."""
    vectors = {i: np.array(v, np.float32).astype(float) for i, v, label, *_ in rows if label == 0 and np.any(v)}
    ids, x = np.array(list(vectors)), np.array(list(vectors.values()))
    for i in asked:
        far = np.sqrt(((x - vectors[i]) ** 2).sum(axis=1))
        order = np.lexsort((ids, far))
        yield i, [(int(j), float(d)) for j, d in zip(ids[order], far[order]) if j != i][:count]


def test_neighbours(spark):
    rows = [*made(3000, 16), (0, None, None, None, None), (90, [0.0] * 16, 0, None, None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = {}
    for r in nearest_neighbours(frame, frame.where("vec_id % 50 = 0"), least=1000).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(got[r["query_id"]])
    want = dict(brute(rows, [i for i in range(0, 3000, 50)], 10))
    assert set(got) == set(want) and all(len(g) == 10 for g in got.values())
    hits = sum(len(set(i for i, _ in got[q]) & set(i for i, _ in want[q])) for q in want)
    assert hits >= 0.97 * 10 * len(want)
    assert [i for i, _ in got[1500]] == [i for i, _ in want[1500]]  # one of 301 copies: those with the smallest ids
    assert all(s == pytest.approx(dict(want[q]).get(i, s), abs=1e-12) for q in got for i, s in got[q])


def test_neighbours_of_few(spark):
    frame = spark.createDataFrame([(100, [1.0, 0.0], 0, "", 0), (100, [1.0, 0.0], 0, "", 0), (2, [0.0, 1.0], 0, "", 0), (3, [0.0, 0.0], 0, "", 0)], SCHEMA)
    got = nearest_neighbours(frame, frame.where("vec_id = 100")).collect()
    assert [(r["query_id"], r["rank"], r["vec_id"], round(r["score"], 6)) for r in got] == [(100, 1, 2, 1.414214)]
    empty = spark.createDataFrame([], SCHEMA)
    assert nearest_neighbours(empty, empty).count() == 0
