import base64
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tillroll.llm import archive

SCHEMA = "record_id long, url string, captured_at string, payload string"


def captures():
    rng = random.Random(1)
    payloads = [None, "", "a", "\r\n\r\n", "a\r\n\r\n", "\r\n\r\na\r\n\r\n\r\n\r\nb", "\r\n", "\n\r\n\r", "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc", "é日本" * 50, "x" * 300000]
    urls = [None, "http://b.example.com/x", "http://a.example.com/", "https://example.com/?q", "http://a.example.com/\r\nX: y"]
    return [(i * 7 % 401, rng.choice(urls), f"2020-01-0{rng.randint(1, 3)}T00:00:00Z", rng.choice(payloads)) for i in range(150)]


@pytest.mark.parametrize("least_bytes", [0, 5])
def test_round_trip(spark, scratch, least_bytes):
    rows = captures()
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    archive.write(archive.with_revisits(df, least_bytes), f"{scratch}/archives")
    found = archive.capture_history(archive.read(spark, f"{scratch}/archives")).collect()
    first = {}
    for i, _, _, payload in sorted(rows):
        first.setdefault(payload or "", i)
    by_id = {r["record_id"]: r for r in found}
    assert len(found) == len(by_id) == len(rows)
    for i, url, at, payload in rows:
        data, r = (payload or "").encode(), by_id[i]
        revisit = first[payload or ""] != i and len(data) >= least_bytes
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r["record_type"], r["refers_to"]) == (("revisit", first[payload or ""]) if revisit else ("response", None))
        assert (r["captured_at"], r["url"]) == (at, (url or "").replace("\r", "").replace("\n", ""))
    order = [(r["url_key"], r["captured_at"], r["record_id"]) for r in found]
    assert order == sorted(order)


def test_loser_tree_merges_runs_of_any_number():
    rng = random.Random(2)
    for runs in range(9):
        lists = [sorted((rng.randint(0, 20), i) for _ in range(rng.randint(0, 12))) for i in range(runs)]
        assert list(archive.merged([iter(x) for x in lists])) == sorted(x for own in lists for x in own)


def test_empty_table(spark, scratch):
    df = spark.createDataFrame([], SCHEMA)
    archive.write(archive.with_revisits(df), f"{scratch}/none")
    assert archive.capture_history(archive.read(spark, f"{scratch}/none")).count() == 0


def test_pages_of_any_url_are_read_back(spark, scratch, small_tables):
    pages = spark.read.parquet(f"{small_tables}/pages.parquet")
    df = pages.select(F.col("page_id").alias("record_id"), "url", F.lit("2020-01-01T00:00:00Z").alias("captured_at"), F.col("html").alias("payload"))
    archive.write(archive.with_revisits(df), f"{scratch}/pages")
    assert archive.read(spark, f"{scratch}/pages").count() == pages.count()
