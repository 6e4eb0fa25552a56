import hashlib
import random
import re

from pyspark.sql import functions as F

from tillroll.llm import middles

RNG = random.Random(5)
TEXTS = [
    None, "", "\n", "\n\n\n", "one line", "one line\n", "a\nb\nc\nd\ne", "a\r\nb\r\n", "price $1 \\ $2\n$0", "é 日本 😀\n😀😀\nz", "has <M> inside\nb", "<\nP>\n<S\n",
    " \u0085\x0b\nx", "x" * 300_000, "line\n" * 200_000, "a\nb\nc\nd\ne",
    *["".join(RNG.choice("ab\n <>PSM") for _ in range(RNG.randrange(60))) for _ in range(300)],
]


def expected(key, text, seed, rate, suffix_first):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rate:
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    p, m, s = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < suffix_first:
        return len(lines), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(lines), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_outputs_equal_slicing_and_texts_come_back(spark):
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, id string, n int")
    for seed, rate, suffix_first in ((7, 100, 50), (1, 60, 0)):
        done = middles.transform(df, "doc_id", "text", seed, rate, suffix_first)
        rows = done.withColumn("restored", middles.restored(F.col("output"), F.col("form"))).collect()
        assert len(rows) == len(TEXTS)
        for r in rows:
            assert tuple(r)[1:6] == expected(r["doc_id"], TEXTS[r["doc_id"]], seed, rate, suffix_first)
            assert r["restored"] == (TEXTS[r["doc_id"]] or "")


def test_null_ids_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, "a\nb"), (None, "a\nb")], "id long, text string")
    found = middles.transform(rows, "id", "text").collect()
    assert len(found) == 2 and found[0] == found[1] and found[0]["n"] == 2
    assert middles.transform(rows.where("false"), "id", "text").collect() == []
