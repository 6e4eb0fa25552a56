"""The named jobs against plain Python, on tables with nulls and repeated rows where there are such."""

import base64
import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import sentencepiece
import xxhash

from graphs import components
from tillroll.llm import jobs


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(data_root):
    beside = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    return next((f for f in (os.path.join(data_root, "odd"), beside) if os.path.isdir(f)), os.path.join(data_root, "sf0.001"))


@pytest.fixture(scope="module")
def texts(spark, tables):
    return {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}


def rows(df, key):
    found = df.collect()
    assert len({r[key] for r in found}) == len(found)
    return {r[key]: r for r in found}


def test_piece_tokens(spark, tables, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = rows(jobs.piece_tokens(spark, tables), "doc_id")
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        ids = library.encode(text or "", add_eos=True)
        assert tuple(found[i])[1:4] == (len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids)))


def test_judged_urls(spark, tables):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]
    pages = {r["page_id"]: r["url"] for r in spark.read.parquet(f"{tables}/pages.parquet").collect()}
    found = rows(jobs.judged_urls(spark, tables), "page_id")
    assert found.keys() == pages.keys()
    for i, url in pages.items():
        rest = (url or "").partition("://")[2]
        host, path = re.fullmatch(r"(?s)([^/?#]*)([^?#]*).*", rest).groups()
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert tuple(found[i])[1:5] == (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_secret_spans(spark, tables, texts):
    kinds = {
        "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, lambda m: len(m[2]) >= 12),
        "access": (r"AKIA[A-Z0-9]+", 0, lambda m: len(m[0]) >= 18), "hex": (r"[0-9a-f]+", 0, lambda m: len(m[0]) >= 16),
    }
    found = rows(jobs.secret_spans(spark, tables), "doc_id")
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        own = {kind: [(m.start(), m.end()) for m in re.finditer(p, text or "", flags) if fits(m)] for kind, (p, flags, fits) in kinds.items()}
        order = sorted((start, list(kinds).index(kind), f"{kind}:{start}:{end}") for kind, spans in own.items() for start, end in spans)
        assert tuple(found[i])[1:5] == (*map(len, own.values()), sha(",".join(o[2] for o in order)))
        assert [s for s in found[i]["spans"].split(",") if s and not s.startswith("random")] == [o[2] for o in order]


def test_fingerprint_groups(spark, tables, texts):
    def fingerprint(text):
        words = re.findall("[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        h = np.array([xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles], np.uint64)
        return sum(1 << bit for bit in range(64) if 2 * int((h >> np.uint64(bit) & np.uint64(1)).sum()) > len(h))

    prints = {i: fingerprint(t) for i, t in texts.items()}
    groups = components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    found = rows(jobs.fingerprint_groups(spark, tables), "doc_id")
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in found.items()} == {i: (f"{p:016x}", groups[i]) for i, p in prints.items()}


def test_archived_pages(spark, tables):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in spark.read.parquet(f"{tables}/pages.parquet").collect()}
    first = {}
    for i in sorted(pages):
        first.setdefault(pages[i], i)
    found = rows(jobs.archived_pages(spark, tables), "page_id")
    assert {i: tuple(r)[1:5] for i, r in found.items()} == {
        i: (len(html), base64.b32encode(hashlib.sha1(html).digest()).decode(), *(("response", None) if first[html] == i else ("revisit", first[html]))) for i, html in pages.items()}


def test_document_shards(spark, tables, texts):
    found = rows(jobs.document_shards(spark, tables), "doc_id")
    slots = {}
    for i, r in found.items():
        text = (texts[i] or "").encode()
        assert tuple(r)[1:4] == (len(text) + 1, zlib.crc32(text), "rows") and r["grown_shard"] is None
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert found.keys() == texts.keys() and set(slots) == set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_gap_examples(spark, tables, texts):
    found = rows(jobs.gap_examples(spark, tables), "doc_id")
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        text, digest = text or "", sha(f"7:{i}")
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        h = [int(digest[8 * n : 8 * n + 8], 16) for n in range(4)]
        a, b = sorted(x % (len(lines) + 1) for x in h[:2])
        p, m, s = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
        plain = not text or re.search("<[PSM]>", text)
        form, out = ("plain", text) if plain else ("spm", f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < 50 else ("psm", f"<P>{p}<S>{s}<M>{m}")
        assert tuple(found[i])[1:] == (len(lines), form, *((None, None) if plain else (len(p), len(m))), sha(out), sha(text))


def test_near_and_nearest_vectors(spark, tables):
    table = {r["vec_id"]: r["embedding"] for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect()}
    usable = {i: np.array(v, float) for i, v in table.items() if v and None not in v and np.isfinite(v).all() and any(v)}
    ids = np.array(sorted(usable))
    x = np.array([usable[i] for i in ids])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = dict(zip(ids.tolist(), unit @ unit.T >= 0.9, strict=True))
    place = {i: n for n, i in enumerate(ids.tolist())}
    groups = components(table, lambda a, b: a in place and b in place and near[a][place[b]])
    found = rows(jobs.near_vectors(spark, tables), "vec_id")
    assert {i: tuple(r)[1:] for i, r in found.items()} == {i: (int(near[i].sum()) - 1 if i in place else 0, groups[i], groups[i] == i) for i in table}

    wanted, got = set(), {(r["query_id"], r["vec_id"]): r for r in jobs.nearest_vectors(spark, tables).collect()}
    for i in ids[ids % 20 == 0].tolist():
        score = x @ usable[i]
        wanted |= {(i, j) for j in [j for j in ids[np.lexsort((ids, -score))].tolist() if j != i][:20]}
    assert len(got) == len(wanted) and len(wanted & got.keys()) >= 0.95 * len(wanted)
    assert all(abs(r["score"] - usable[q] @ usable[v]) < 1e-9 for (q, v), r in got.items())
