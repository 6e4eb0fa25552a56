from collections import Counter

from tillroll.llm import sharding


def test_each_row_has_one_slot_and_the_order_is_reproducible(spark):
    for rows in (0, 1, 2, 7, 100, 5003):
        df = spark.range(rows).selectExpr("id", "id % 3 as shard", "'x' as _number")
        found = {r["id"]: (r["shard"], r["slot"]) for r in sharding.shard_rows(df, "id", 8).collect()}
        counts = Counter(shard for shard, _ in found.values())
        assert len(found) == rows and len(set(found.values())) == rows
        assert sum(counts.values()) == rows and (not rows or max(counts.values()) - min(counts[s] for s in range(8)) <= 1)
        assert all(slot < counts[shard] for shard, slot in found.values())
        again = {r["id"]: (r["shard"], r["slot"]) for r in sharding.shard_rows(df.repartition(5), "id", 8).collect()}
        assert again == found
        if rows > 1000:
            other = {r["id"]: (r["shard"], r["slot"]) for r in sharding.shard_rows(df, "id", 8, seed=1).collect()}
            assert sum(other[i] == found[i] for i in found) < rows / 50
            # Neighbours are spread: about an eighth of them share a shard.
            assert abs(sum(found[i][0] == found[i + 1][0] for i in range(rows - 1)) / rows - 1 / 8) < 0.03


def test_repeated_and_null_keys_are_kept(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, None), (None, "b")], "id long, text string")
    found = sharding.shard_rows(df, "id", 2).collect()
    assert Counter((r["shard"], r["slot"]) for r in found) == {(0, 0): 1, (0, 1): 1, (1, 0): 1, (1, 1): 1}
    assert Counter((r["id"], r["text"]) for r in found) == {(1, "a"): 2, (None, None): 1, (None, "b"): 1}
