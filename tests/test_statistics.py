import numpy as np
from pyspark.sql import functions as F

from tillroll.functions import exact_percentiles, with_global_rank
from tillroll.operators.distributions import histogram


def test_exact_percentiles_match_numpy_with_ties_and_groups(spark):
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.integers(0, 20, 500).astype(float), rng.normal(size=300), [np.nan] * 5])
    groups = rng.integers(0, 3, len(values))
    df = spark.createDataFrame([(int(g), float(v)) for g, v in zip(groups, values)], "g int, v double")
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = exact_percentiles(df, "v", probs, by="g", num_partitions=5)
    for g in range(3):
        sel = values[(groups == g) & ~np.isnan(values)]
        for p in probs:
            assert abs(got[(g, p)] - np.percentile(sel, p * 100)) < 1e-9


def test_exact_percentiles_textbook_case(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    assert exact_percentiles(df, "v", [0.25])[(None, 0.25)] == 1.75


def test_global_rank_is_consecutive_and_ordered(spark):
    rng = np.random.default_rng(1)
    vals = rng.integers(0, 50, 2000)
    df = spark.createDataFrame([(int(i), int(v)) for i, v in enumerate(vals)], "id int, v int")
    ranked = with_global_rank(df, [F.col("v").desc(), F.col("id").asc()], "r", num_partitions=7).collect()
    order = sorted(range(len(vals)), key=lambda i: (-vals[i], i))
    assert sorted(r["r"] for r in ranked) == list(range(1, len(vals) + 1))
    by_id = {r["id"]: r["r"] for r in ranked}
    assert [by_id[i] for i in order] == list(range(1, len(vals) + 1))


def test_histogram_matches_numpy_after_trim(spark):
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.exponential(50, 3000).round(2), [1e6, 2e6]])
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    got = sorted(histogram(df, "v", 50).collect(), key=lambda r: r["Bin"])
    kept = values[values <= np.percentile(values, 99)]
    counts, edges = np.histogram(kept, bins=50)
    assert [r["Count"] for r in got] == counts.tolist()
    assert abs(got[0]["Lower"] - edges[0]) < 1e-9 and abs(got[-1]["Upper"] - edges[-1]) < 1e-6
    assert sum(r["Count"] for r in got) == len(kept)


def test_histogram_of_constant_column(spark):
    df = spark.createDataFrame([(5.0,)] * 10, "v double")
    got = sorted(histogram(df, "v", 30).collect(), key=lambda r: r["Bin"])
    counts, edges = np.histogram(np.full(10, 5.0), bins=30)
    assert [r["Count"] for r in got] == counts.tolist()
    assert abs(got[0]["Lower"] - 4.5) < 1e-12
