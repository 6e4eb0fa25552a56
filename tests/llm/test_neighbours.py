import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import neighbours
from tillroll.llm.posting_lists import Graph, centroids


def expected(rows, every, most):
    """(ids, scores) of the nearest for each query, by comparing all pairs."""
    usable = {i: np.array(v, float) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    width = max(map(len, usable.values()), default=0)
    ids = np.array(sorted(usable))
    x = np.array([np.pad(usable[i], (0, width - len(usable[i]))) for i in ids]).reshape(len(ids), width)
    found = {}
    for i, own in zip(ids, x, strict=True):
        if i % every == 0:
            score = (x * own).sum(axis=1)
            found[i] = [(int(ids[j]), score[j]) for j in np.lexsort((ids, -score)) if ids[j] != i][:most]
    return found


def searched(spark, rows, every=20, most=20, number="double"):
    df = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], f"vec_id long, v array<{number}>, vector string, id int")
    found = {}
    for r in neighbours.nearest(df, "vec_id", "v", F.col("vec_id") % every == 0, most).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(found[r["query_id"]])
    return found


def recall(found, wanted):
    pairs = {(q, i) for q, near in wanted.items() for i, _ in near}
    return len(pairs & {(q, i) for q, near in found.items() for i, _ in near}) / len(pairs)


@pytest.mark.parametrize("length, spread", [(64, 0.0), (64, 3.0), (300, 0.0)])
def test_recall_with_many_lists(spark, monkeypatch, length, spread):
    monkeypatch.setattr(neighbours, "LIST", 64)
    monkeypatch.setattr(neighbours, "SHELF", 200 * length)
    rng = np.random.default_rng(4)
    centers = spread * rng.normal(size=(40, length))
    x = rng.normal(size=(5000, length)) + centers[rng.integers(0, 40, 5000)]
    x *= rng.uniform(0.7, 1.3, size=(5000, 1))
    rows = list(enumerate(x.tolist()))
    found, wanted = searched(spark, rows), expected(rows, 20, 20)
    assert found.keys() == wanted.keys() and all(len(near) == 20 for near in found.values())
    assert recall(found, wanted) >= 0.95
    for query, near in found.items():
        assert np.allclose([s for _, s in near], [x[query] @ x[i] for i, _ in near], rtol=1e-12, atol=1e-12)
        assert near == sorted(near, key=lambda n: (-n[1], n[0]))


def test_copies_ties_and_odd_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [[1.0, 2.0, 3.0]] * 90 + [[float(a), float(b), 1.0] for a in range(-3, 4) for b in range(-3, 4)] * 2
    rows += [None, [], [0.0] * 3, [None, 1.0, 2.0], [float("nan"), 1.0, 1.0], [float("inf"), 0.0, 0.0], [5.0], [1e100, 0.0, 0.0]]
    rows = [(int(i), v) for i, v in zip(rng.permutation(len(rows)), rows, strict=True)] + [(None, [1.0, 1.0, 1.0])]
    assert searched(spark, rows, every=3, most=7) == expected(rows, 3, 7)


def test_few_and_no_vectors(spark):
    assert searched(spark, [(0, [1.0, 0.0]), (1, [1.0, 1.0])], number="float") == {0: [(1, 1.0)]}
    assert searched(spark, [(0, [1.0])]) == {} and searched(spark, []) == {}


def test_a_graph_search_finds_the_lists_that_comparing_all_finds():
    rng = np.random.default_rng(6)
    x = rng.normal(size=(20_000, 16)) + 4 * rng.normal(size=(60, 16))[rng.integers(0, 60, 20_000)]
    fitted = centroids(x, 500)
    rows, lists = Graph(fitted).within(x[:1000], 1.2)
    distances = np.linalg.norm(x[:1000, None] - fitted, axis=2)
    wanted = {tuple(p) for p in np.argwhere(distances <= 1.2 * distances.min(axis=1, keepdims=True)).tolist()}
    found = set(zip(rows.tolist(), lists.tolist(), strict=True))
    assert len(found & wanted) > 0.98 * len(wanted)
