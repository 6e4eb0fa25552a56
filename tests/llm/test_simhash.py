import random
import re

import xxhash

from graphs import components
from tillroll.llm import simhash


def expected_print(text, words):
    parts = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not parts:
        return 0
    shingles = [" ".join(parts[i : i + words]) for i in range(max(1, len(parts) - words + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def texts():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)] + ["ÄRGER", "Ärger", " x", "a\x0bb", "日本"]
    rows = [None, "", " \t\n", "one", "one two", "ONE two", "a b c", "  a"]
    for _ in range(25):
        own = rng.choices(vocabulary, k=rng.randint(20, 400))
        rows += [" ".join(own)] * rng.randint(1, 3)
        for _ in range(4):
            own = own.copy()
            own[rng.randrange(len(own))] = rng.choice(vocabulary)
            rows.append("  ".join(own))
    return rows


def test_fingerprints_and_groups_equal_brute_force(spark):
    rows = texts()
    df = spark.createDataFrame([(i * 3, t, "x", 1) for i, t in enumerate(rows)], "id long, text string, component_id string, print int")
    for bits in (3, 0, 6):
        prints = {i * 3: expected_print(t, 3) for i, t in enumerate(rows)}
        groups = components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= bits)
        found = {r["id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in simhash.link(df, "id", "text", 3, bits).collect()}
        assert found == {i: (prints[i], groups[i]) for i in prints}


def test_chains_miss_no_pair_within_the_bits(spark):
    rng = random.Random(5)
    import numpy as np

    for bits in (1, 3, 5, 7):
        apart = np.array([sum(1 << k for k in rng.sample(range(64), rng.randint(0, bits))) for _ in range(3000)], np.uint64).view(np.int64)
        assert simhash._chained(apart, bits).all()
        wide = np.array([sum(1 << k for k in rng.sample(range(64), bits + 1)) for _ in range(3000)], np.uint64).view(np.int64)
        assert not simhash._chained(wide, bits).any()


def test_empty_table(spark):
    assert simhash.link(spark.createDataFrame([], "id long, text string"), "id", "text").collect() == []
