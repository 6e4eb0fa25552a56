"""Each relational job against its expected-result SQL, run by DuckDB on the same tables."""

import glob
import math
import os

import duckdb
import pytest

from tillroll.plans import audit, baskets, cleaning, customers, history, sales, segmentation, workbooks

MODULES = [baskets, cleaning, audit, sales, customers, history, segmentation, workbooks]
SKIP = {"WHITESPACE_SQL", "TIERS_SQL"}


def _pairs():
    for mod in MODULES:
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and name not in SKIP:
                base = name[:-4].lower()
                fn = getattr(mod, base + "_job", None) or getattr(mod, base)
                yield pytest.param(fn, getattr(mod, name), id=base)


def _norm(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append("nan" if math.isnan(v) else round(v, 6))
        else:
            out.append(v)
    return tuple(out)


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def _folders(data_root):
    folders = [os.path.join(data_root, "sf0.001")]
    odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(data_root, "odd")):
        folders.append(os.path.join(data_root, "odd"))
    elif os.path.isdir(odd):
        folders.append(odd)
    return folders


@pytest.mark.parametrize("fn,sql", list(_pairs()))
def test_job_matches_reference_sql(spark, data_root, fn, sql):
    for folder in _folders(data_root):
        df = fn(spark, folder)
        got = sorted((_norm(r) for r in df.collect()), key=_key)
        con = duckdb.connect()
        for path in glob.glob(f"{folder}/*.parquet"):
            con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM '{path}'")
        res = con.execute(sql)
        want = sorted((_norm(r) for r in res.fetchall()), key=_key)
        assert [d[0] for d in res.description] == df.columns
        assert got == want, folder
