import random

from tillroll.llm import url_rules

URLS = [
    None, "", "no scheme", "http://", "HTTP://WWW.Example.COM/en/1?q=/x#y", "https://example.com", "https://example.com?x=/en/", "ftp://a://b/c",
    "http://community/", "http://example.com./en/", "http://notexample.com/en/", "http://É.com/en/", "http://" + "a." * 500 + "com/" + "x" * 5000, "http://a..b/en/",
]


def expected(url, rules):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
        path = rest[cut:].split("?")[0].split("#")[0]
    fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2]), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def test_verdicts_equal_brute_force(spark):
    rng = random.Random(2)
    label = lambda: rng.choice(["com", "net", "a", "b", "example", "www", "co", "comm"])
    host = lambda most: ".".join(label() for _ in range(rng.randint(1, most)))
    path = lambda most: "/" + "".join(rng.choice(["en/", "e", "fr/", "x"]) for _ in range(rng.randint(0, most)))
    rules = [(host(3), rng.choice([path(2), path(2), ""]), rng.choice(["allow", "block"])) for _ in range(60)] + [("com", "/", "allow"), ("com", "/", "block")]
    urls = URLS + [f"https://{host(4)}{path(4)}" for _ in range(1500)] + ["https://a.com/en/"] * 500
    df = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id int, url string, host string, verdict string")
    own = spark.createDataFrame([*rules, (None, "/", "block"), ("com", None, "block")], "host string, path string, verdict string")
    found = {r["page_id"]: tuple(r)[1:] for r in url_rules.judge(df, "page_id", "url", own).collect()}
    assert found == {i: expected(u, rules) for i, u in enumerate(urls)}


def test_no_rules_and_no_urls(spark):
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    urls = spark.createDataFrame([(1, "http://a.b/c")], "id int, url string")
    assert [tuple(r) for r in url_rules.judge(urls, "id", "url", rules, "block").collect()] == [(1, "a.b", "/c", None, "block")]
    assert url_rules.judge(urls.where("id > 1"), "id", "url", rules).collect() == []


def test_very_long_urls(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("b.com", "/aa", "block")], "host string, path string, verdict string")
    urls = [f"http://{host}.com/{'a' * 200_000}{i}" for i, host in enumerate(["a", "b", "c.b", "a." * 50_000 + "b"])]
    found = url_rules.judge(spark.createDataFrame(list(enumerate(urls)), "id int, url string"), "id", "url", rules)
    assert [r["verdict"] for r in found.orderBy("id").collect()] == ["allow", "block", "block", "block"]
