import random
import re
import time

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm import repeats


def expected(text):
    words = re.findall("[^\x20\x09-\x0D]+", text or "")
    n, found = len(words), []
    for q in range(1, n // 4 + 1):
        i = 0
        while i < n - q:
            end = i
            while end < n - q and words[end] == words[end + q]:
                end += 1
            stretch = words[i : end + q]
            if len(stretch) >= max(6, 4 * q) and not any(stretch[p:] == stretch[:-p] for p in range(1, q)):
                found.append((i, end + q - i, q))
            i = end + 1
    found.sort(key=lambda r: (r[0], r[2]))
    dropped = {i for start, length, q in found for i in range(start + q, start + length)}
    return found, " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up(rng):
    """Words of a small vocabulary with some stretches repeated, so that runs touch and nest."""
    words = []
    while len(words) < rng.randrange(120):
        part = [rng.choice("abc"[: rng.randint(1, 3)]) for _ in range(rng.randint(1, 9))]
        words += part * rng.choice((1, 1, 2, 4, 5))
    return rng.choice((" ", "\n", " \t ")).join(words)


def test_runs_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", "  ", "a a a a a", "a a a a a a", "a b " * 3, " a b " * 4, "x x " * 7, "é é é", *(made_up(rng) for _ in range(1500))]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    rows = df.select("id", repeats.find(F.col("text")).alias("found")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert ([tuple(run) for run in r["found"]["runs"]], r["found"]["collapsed"]) == expected(texts[r["id"]]), texts[r["id"]]
    assert df.where("false").select(repeats.find(F.col("text"))).collect() == []


def test_very_long_texts_take_time_in_proportion():
    rng = np.random.default_rng(1)
    passage = rng.integers(0, 50_000, 7_000)
    took = []
    for times in (20, 80):
        begun = time.process_time()
        words = np.concatenate([np.tile(passage, times), np.zeros(1_000 * times, np.int64)])
        assert [r[1:] for r in repeats.runs(words) if r[2] > 1] == [(7_000 * times, 7_000)]
        assert (7_000 * times, 1_000 * times, 1) in repeats.runs(words)
        took.append(time.process_time() - begun)
    assert took[1] < 12 * took[0]
