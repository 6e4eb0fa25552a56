import math

import numpy as np
import pyarrow as pa
import pytest

from graphs import components
from tillroll.llm import embeddings
from tillroll.llm.near import in_groups


def expected(rows):
    def unit(v):
        if not v or None in v or not np.isfinite(v).all() or not np.any(v):
            return None
        x = np.array(v) / np.abs(v).max()
        return x / np.linalg.norm(x)

    units = [unit(v) for v in rows]
    near = [[j for j, b in enumerate(units) if i != j and a is not None and b is not None and len(a) == len(b) and a @ b >= 0.9] for i, a in enumerate(units)]
    groups = components(range(len(rows)), lambda a, b: b in near[a])
    return {i: (len(near[i]), groups[i], groups[i] == i) for i in range(len(rows))}


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = []
    for _ in range(60):
        center = rng.normal(size=24)
        rows += [(center + rng.normal(size=24) * s).tolist() for s in (0, 0, 0.1, 0.3, 0.45)]
    rows += [(rng.normal(size=24) * 0.05 + 1).tolist() for _ in range(150)]  # one large group
    rows += [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23, [1.0, 2.0], [2.0, 4.0], [1e300] * 24]
    df = spark.createDataFrame([(i, v, "x") for i, v in enumerate(rows)], "vec_id long, v array<double>, vector string")
    found = {r["vec_id"]: tuple(r)[1:] for r in embeddings.link(df, "vec_id", "v", 0.9).collect()}
    assert found == expected(rows)


def test_large_buckets_are_searched_in_blocks(spark, monkeypatch):
    rng = np.random.default_rng(2)
    rows = [(rng.normal(size=24) * s + 1).tolist() for s in (0.1, 0.36, 0.42) for _ in range(100)]
    sizes = []

    def measured(candidates, key, search, schema):
        sizes.append(candidates.groupBy(key).count().agg({"count": "max"}).first()[0])
        return in_groups(candidates, key, search, schema)

    monkeypatch.setattr(embeddings, "_BLOCK", 20)
    monkeypatch.setattr(embeddings, "in_groups", measured)
    df = spark.createDataFrame(list(enumerate(rows)), "vec_id long, v array<double>")
    found = {r["vec_id"]: tuple(r)[1:] for r in embeddings.link(df, "vec_id", "v", 0.9).collect()}
    assert found == expected(rows) and len({group for _, group, _ in found.values()}) > 2
    # Twice a rough and an exact search, and the count.
    assert len(sizes) == 5 and max(sizes[:4]) < 80  # two blocks, and what chance adds


def test_empty_table(spark):
    assert embeddings.link(spark.createDataFrame([], "id long, v array<float>"), "id", "v").collect() == []


def pairs_at(cosine, length, count, seed=3):
    """Random pairs of unit vectors with exactly this cosine."""
    rng = np.random.default_rng(seed)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    a, b = unit(rng.normal(size=(count, length))), rng.normal(size=(count, length))
    b = unit(b - (a * b).sum(axis=1, keepdims=True) * a)
    return a, cosine * a + math.sqrt(1 - cosine * cosine) * b


@pytest.mark.parametrize("length", [64, 384])
@pytest.mark.parametrize("hashes", [1, 2, 3])
def test_pairs_at_the_threshold_meet_whatever_the_number_of_hashes(length, hashes):
    a, b = pairs_at(0.9, length, 1000)
    met = np.zeros(len(a), bool)
    for table in range(embeddings.SEARCHED[hashes][0]):
        x, y = embeddings.buckets(a, hashes, table), embeddings.buckets(b, hashes, table)
        met |= (x[:, :, None] == y[:, None, :]).any(axis=(1, 2))
    assert met.mean() >= 0.99


def test_more_rows_take_more_hashes():
    assert [embeddings.hashes_for(rows, 64) for rows in (10, 50_000, 1_000_000, 10**10)] == [1, 1, 2, 3]


def test_rounding_errors_stay_within_their_bound():
    a, b = pairs_at(0.9, 64, 500)
    x = np.concatenate([a, b, np.eye(64)])
    read, error = embeddings.read_rounded(pa.array(embeddings.rounded(x), pa.binary()))
    assert (np.abs(read @ read.T - x @ x.T) <= error[:, None] + error).all() and error.max() < 0.02


def test_planted_copies_near_the_threshold_are_told_apart(spark):
    """Cosines so close to the threshold that rounded vectors leave them open."""
    (a, above), (_, below) = pairs_at(0.9001, 64, 300), pairs_at(0.8999, 64, 300)
    rows = [*a.tolist(), *above.tolist(), *below.tolist()]
    df = spark.createDataFrame(list(enumerate(rows)), "vec_id long, v array<double>")
    found = {r["vec_id"]: tuple(r)[1:] for r in embeddings.link(df, "vec_id", "v", 0.9).collect()}
    wanted = expected(rows)
    assert sum(found[i] == wanted[i] for i in wanted) >= 0.99 * len(wanted)
    assert all(links <= wanted[i][0] for i, (links, _, _) in found.items())
