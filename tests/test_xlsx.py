import datetime as dt
import os
import zipfile

import pytest

from tillroll.sources import workbook, xlsx

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def _sheet(rows):
    body = []
    for r, cells in rows:
        body.append(f'<row r="{r}">' + "".join(cells) + "</row>")
    return f'<?xml version="1.0"?><worksheet {NS}><sheetData>{"".join(body)}</sheetData></worksheet>'


def _shared(strings):
    items = []
    for s in strings:
        if isinstance(s, list):
            items.append("<si>" + "".join(f"<r><t>{t}</t></r>" for t in s) + "</si>")
        else:
            items.append(f"<si><t>{s}</t></si>")
    return f'<?xml version="1.0"?><sst {NS}>{"".join(items)}</sst>'


def _book(path, parts, strings=None):
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f"<workbook {NS}/>")
        if strings is not None:
            z.writestr("xl/sharedStrings.xml", _shared(strings))
        for name, xml in parts.items():
            z.writestr(f"xl/worksheets/{name}", xml)


def s(ref, i):
    return f'<c r="{ref}" t="s"><v>{i}</v></c>'


def n(ref, v):
    return f'<c r="{ref}"><v>{v}</v></c>'


def inline(ref, text):
    return f'<c r="{ref}" t="inlineStr"><is><t>{text}</t></is></c>'


HEAD = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]


@pytest.fixture(scope="module")
def decoded(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("drop")
    os.makedirs(root / "week", exist_ok=True)
    strings = [f" {h} " for h in HEAD] + [["United ", "Kingdom"]]
    head = [s(f"{c}1", i) for i, c in enumerate("BCDEFGHA")]
    _book(root / "week" / "one.xlsx", {"sheet1.xml": _sheet([
        (1, head + [inline("AB1", "Notes")]),
        (2, [s("A2", 8), n("B2", "5000001"), inline("C2", "85123A"), n("E2", " 12 "), n("F2", "40513.35138888889"),
             n("G2", "2.55"), '<c t="n"><v>9</v></c>']),
        (3, [n("E3", "1,000"), inline("F3", "2010-12-01")]),
    ])}, strings)
    _book(root / "week" / "two.xlsx", {
        "sheet2.xml": _sheet([(1, [inline("A1", "notes only")])]),
        "sheet10.xml": _sheet([(1, [inline(f"{c}1", h) for c, h in zip("ABCDEFGH", HEAD)]), (2, [n("D2", "1e3")])]),
    })
    _book(root / "week" / "three.xlsx", {"sheet1.xml": _sheet([(1, [inline("A1", "InvoiceNo")]), (2, [n("A2", "1")])])})
    tables = xlsx.read_workbooks(spark, str(root))
    return tables, workbook.ingest(tables.cells, tables.strings, tables.files)


def test_decoded_tables(decoded):
    tables, _ = decoded
    files = {r["file_name"]: r for r in tables.files.collect()}
    assert set(files) == {"week/one.xlsx", "week/two.xlsx", "week/three.xlsx"}
    assert files["week/two.xlsx"]["sheet_parts"] == ["xl/worksheets/sheet10.xml", "xl/worksheets/sheet2.xml"]
    assert sorted(r["delivery_id"] for r in files.values()) == [1, 2, 3]
    runs = {r["string_index"]: r["runs"] for r in tables.strings.where("file_name = 'week/one.xlsx'").collect()}
    assert runs[8] == ["United ", "Kingdom"]
    refless = tables.cells.where("cell_ref IS NULL").collect()
    assert len(refless) == 1 and refless[0]["value"] == "9"
    assert tables.unreadable.count() == 0


def test_ingest_from_files(decoded):
    _, result = decoded
    lines = {(r["file_name"], r["row_num"]): r for r in result.lines.collect()}
    row = lines[("week/one.xlsx", 2)]
    assert row["Country"] == "United Kingdom" and row["InvoiceNo"] == "5000001" and row["StockCode"] == "85123A"
    assert row["Quantity"] == 12.0 and row["InvoiceDate"] == dt.datetime(2010, 12, 1, 8, 26)
    assert lines[("week/one.xlsx", 3)]["Quantity"] is None and lines[("week/one.xlsx", 3)]["InvoiceDate"] is None
    assert lines[("week/two.xlsx", 2)]["Quantity"] == 1000.0
    rejected = {r["file_name"]: r["MissingHeaders"] for r in result.rejected.collect()}
    assert rejected == {"week/three.xlsx": "Country, CustomerID, Description, InvoiceDate, Quantity, StockCode, UnitPrice"}


def test_packages_that_broke_off_are_reported_and_read_when_they_arrive_again(spark, tmp_path):
    sheet = '<c r="A1" t="inlineStr"><is><r><t>a &amp; </t></r><r><t> b</t></r></is></c><c t="inlineStr"><is/></c><c r="C1" t="inlineStr"/><c r="D1"><v></v></c><c r="E1" t="s"><v>0</v></c>'
    _book(tmp_path / "whole.xlsx", {"sheet1.xml": _sheet([(7, [sheet])]).replace("</row>", "</row><row><c><v>1</v></c></row>"), "other.xml": "<x/>"}, [""])
    _book(tmp_path / "none.xlsx", {"other.xml": "<x/>"})
    _book(tmp_path / "open.xlsx", {"sheet1.xml": "<worksheet><sheetData>"})
    whole, none, unclosed = ((tmp_path / f"{n}.xlsx").read_bytes() for n in ("whole", "none", "open"))
    at = whole.index(b"inlineStr") if b"inlineStr" in whole else len(whole) // 3
    damaged = whole[:at] + b"X" + whole[at + 1 :]
    day = lambda n: dt.datetime(2011, 1, n)
    rows = [(1, "a", day(1), whole[: len(whole) // 2]), (2, "a", day(3), whole), (3, "a", day(2), whole), (4, "b", day(1), none), (5, "c", day(1), unclosed),
            (6, "d", day(1), None), (7, "e", day(1), b""), (8, "f", day(1), damaged), (9, "g", day(5), whole)]
    found = xlsx.read_packages(spark.createDataFrame(rows, "delivery_id long, file_name string, delivered_at timestamp_ntz, content binary"))
    assert {r["delivery_id"] for r in found.unreadable.collect()} == {1, 4, 5, 6, 7, 8}
    assert {(r["delivery_id"], r["byte_size"], *r["sheet_parts"]) for r in found.files.collect()} == {(n, len(whole), "xl/worksheets/sheet1.xml") for n in (2, 3, 9)}
    cells = [tuple(r)[1:] for r in found.cells.where("file_name = 'a'").collect()]
    part = "xl/worksheets/sheet1.xml"
    assert cells == [(part, 7, "A1", "inlineStr", "a &  b"), (part, 7, None, "inlineStr", ""), (part, 7, "C1", "inlineStr", None),
                     (part, 7, "D1", None, None), (part, 7, "E1", "s", "0"), (part, 8, None, None, "1")]
    assert {r["file_name"] for r in found.cells.collect()} == {"a", "g"} and found.strings.count() == 2


def test_ingestion_runs_from_unpacked_deliveries(spark, small_tables, scratch):
    from tillroll.plans import workbooks

    cells = workbooks.raw_workbook_scan(spark, small_tables, f"{scratch}/tables")
    assert cells.columns == ["file_name", "sheet_part", "row_num", "cell_ref", "cell_type", "value"]
    lines = workbooks.workbook_ingest(spark, f"{scratch}/tables", f"{scratch}/ingested")
    again = workbooks.incremental_workbook_ingest(spark, f"{scratch}/tables", f"{scratch}/state", batch_bytes=10_000)
    assert lines.count() > 0 and sorted(map(str, lines.collect())) == sorted(map(str, again.collect()))
    known = spark.read.parquet(f"{small_tables}/workbook_packages.parquet").count()
    assert known == spark.read.parquet(f"{scratch}/tables/workbook_files.parquet").count() + spark.read.parquet(f"{scratch}/tables/unreadable_deliveries").count()
