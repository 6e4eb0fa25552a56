import random
import re
from collections import Counter

from tillroll.llm import leaks


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def similarity(a, b):
    a, b = Counter(a), Counter(b)
    return sum((a & b).values()) / sum((a | b).values())


def test_near_copies_equal_brute_force(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(40)]
    prose = lambda n: rng.choices(vocabulary, k=n)
    items = [prose(rng.randint(9, 60)) for _ in range(25)] + [["a", "b", "c", "d"], [], ["x"] * 12]
    docs = [None, "", "w1 w2 w3", " ".join(prose(4000)), "x " * 40]
    for item in items[:25]:
        for edits in (0, 1, 2, 4, 9):
            copy = item.copy()
            for _ in range(edits):
                at = rng.randrange(len(copy))
                copy[at : at + rng.randint(0, 1)] = prose(rng.randint(0, 2))
            docs.append(", ".join([*prose(rng.randint(0, 50)), *map(str.upper, copy), *prose(rng.randint(0, 50))]))
    for item in items[:25]:  # parts in another order
        docs.append(" ".join([*prose(30), *item[len(item) // 2 :], *item[: len(item) // 2], *prose(30)]))
    items = [" ".join(i) for i in items] + [None]
    found = leaks.find(
        spark.createDataFrame([(i, d, 1) for i, d in enumerate(docs)], "doc_id int, text string, size int"), "doc_id", "text",
        spark.createDataFrame([(i, d, "x") for i, d in enumerate(items)], "item_id int, text string, doc_id string"), "item_id", "text",
    ).collect()
    expected = {}
    for d, doc in enumerate(map(shingles, docs)):
        for i, item in enumerate(map(shingles, items)):
            starts = range(max(1, len(doc) - len(item) + 1)) if item and doc else ()
            best = max((similarity(doc[s : s + len(item)], item) for s in starts), default=0)
            if best >= 0.8:
                expected[d, i] = best
    assert len(expected) > 30
    assert {(r["doc_id"], r["item_id"]): round(r["similarity"], 9) for r in found} == {k: round(v, 9) for k, v in expected.items()}
    for r in found:
        window = shingles(docs[r["doc_id"]])[r["start"] : r["start"] + r["length"] - 4]
        assert abs(similarity(window, shingles(items[r["item_id"]])) - r["similarity"]) < 1e-9


def test_empty_tables(spark):
    some, none = spark.createDataFrame([(1, "a b c d e f")], "id int, text string"), spark.createDataFrame([], "id int, text string")
    for docs, items in ((none, some), (some, none), (none, none)):
        assert leaks.find(docs, "id", "text", items.toDF("item", "text"), "item", "text").collect() == []


def test_many_parts_and_repeated_ids_lose_and_repeat_nothing(spark, monkeypatch):
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(500)}" for _ in range(20 + i % 3)) for i in range(30)]
    # Two texts of one length for each id, some without an id, and all of them twice.
    items = [(None if i % 15 == 0 else i % 15, t) for i, t in enumerate(texts)] * 2
    docs = [(i, f"before {t} after") for i, t in enumerate(texts)] + [(99, " ".join(texts))]
    frames = spark.createDataFrame(docs, "id int, text string"), spark.createDataFrame(items, "item int, text string")
    search = lambda: sorted(map(str, leaks.find(frames[0], "id", "text", frames[1], "item", "text").collect()))
    whole = search()
    assert len(whole) == 30 + 15
    monkeypatch.setattr(leaks, "BROADCAST_ROWS", 500)
    assert search() == whole
