import datetime as dt

import pytest

from tillroll.sources import workbook

CELLS = "file_name string, sheet_part string, row_num bigint, cell_ref string, cell_type string, value string"
STRINGS = "file_name string, string_index bigint, runs array<string>"
FILES = "delivery_id bigint, file_name string, delivered_at timestamp_ntz, byte_size bigint, sheet_parts array<string>"
HEAD = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]


def _header(file, part, letters, names, padded=False):
    return [(file, part, 1, f"{c}1", "inlineStr", (f" {n} " if padded else n)) for c, n in zip(letters, names)]


@pytest.fixture(scope="module")
def ingested(spark):
    cells, strings = [], []
    # a.xlsx: shared strings (one with two runs), reordered padded headers, a column past Z.
    cells += [("a.xlsx", "xl/worksheets/sheet1.xml", 1, f"{c}1", "s", str(i)) for i, c in enumerate("ABCDEFGH")]
    names = ["Country", "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID"]
    strings += [("a.xlsx", i, [f" {n}"]) for i, n in enumerate(names)]
    strings += [("a.xlsx", 8, ["United ", "Kingdom"]), ("a.xlsx", 9, ["MUG"])]
    cells += [("a.xlsx", "xl/worksheets/sheet1.xml", 1, "AB1", "inlineStr", "Notes")]
    cells += [
        ("a.xlsx", "xl/worksheets/sheet1.xml", 2, "A2", "s", "8"),
        ("a.xlsx", "xl/worksheets/sheet1.xml", 2, "B2", "n", "5000001"),
        ("a.xlsx", "xl/worksheets/sheet1.xml", 2, "C2", "inlineStr", " 85123A "),
        ("a.xlsx", "xl/worksheets/sheet1.xml", 2, "D2", "s", "9"),
        ("a.xlsx", "xl/worksheets/sheet1.xml", 2, "E2", None, " 12 "),
        ("a.xlsx", "xl/worksheets/sheet1.xml", 2, "F2", "n", "40513.35138888889"),
        ("a.xlsx", "xl/worksheets/sheet1.xml", 2, "G2", "n", "2.55"),
        ("a.xlsx", "xl/worksheets/sheet1.xml", 2, "AB2", "inlineStr", "note"),
        ("a.xlsx", "xl/worksheets/sheet1.xml", 3, "B3", "inlineStr", "C5000002"),
        ("a.xlsx", "xl/worksheets/sheet1.xml", 3, "E3", "n", "1,000"),
        ("a.xlsx", "xl/worksheets/sheet1.xml", 3, "F3", "inlineStr", "2010-12-01"),
        ("a.xlsx", "xl/worksheets/sheet1.xml", 3, None, "n", "7"),
        ("a.xlsx", "xl/worksheets/sheet1.xml", 3, "H3", "n", None),
    ]
    # b.xlsx: no shared strings; data in sheet10.xml, a decoy in sheet2.xml.
    cells += _header("b.xlsx", "xl/worksheets/sheet10.xml", "ABCDEFGH", HEAD, padded=True)
    cells += [("b.xlsx", "xl/worksheets/sheet10.xml", 2, "D2", "n", "1e3"),
              ("b.xlsx", "xl/worksheets/sheet2.xml", 1, "A1", "inlineStr", "just notes")]
    # c.xlsx: Country and Description headers missing.
    cells += _header("c.xlsx", "xl/worksheets/sheet1.xml", "ABCDEF", [n for n in HEAD if n not in ("Country", "Description")])
    cells += [("c.xlsx", "xl/worksheets/sheet1.xml", 2, "A2", "n", "1")]
    files = [
        (1, "a.xlsx", dt.datetime(2011, 1, 1), 10, ["xl/worksheets/sheet1.xml"]),
        (2, "b.xlsx", dt.datetime(2011, 1, 2), 10, ["xl/worksheets/sheet2.xml", "xl/worksheets/sheet10.xml"]),
        (3, "c.xlsx", dt.datetime(2011, 1, 3), 10, ["xl/worksheets/sheet1.xml"]),
        (4, "a.xlsx", dt.datetime(2011, 1, 4), 10, ["xl/worksheets/sheet1.xml"]),
    ]
    result = workbook.ingest(spark.createDataFrame(cells, CELLS), spark.createDataFrame(strings, STRINGS),
                             spark.createDataFrame(files, FILES))
    return {(r["file_name"], r["row_num"]): r for r in result.lines.collect()}, result.rejected.collect()


def test_shared_inline_and_typed_values(ingested):
    lines, _ = ingested
    row = lines[("a.xlsx", 2)]
    assert row["Country"] == "United Kingdom" and row["Description"] == "MUG"
    assert row["InvoiceNo"] == "5000001" and row["StockCode"] == "85123A"
    assert row["Quantity"] == 12.0 and row["UnitPrice"] == 2.55 and row["CustomerID"] is None
    assert row["InvoiceDate"] == dt.datetime(2010, 12, 1, 8, 26)


def test_unreadable_values_and_missing_cells_are_null(ingested):
    lines, _ = ingested
    row = lines[("a.xlsx", 3)]
    assert row["InvoiceNo"] == "C5000002" and row["StockCode"] == "None"
    assert row["Quantity"] is None and row["InvoiceDate"] is None and row["Country"] is None


def test_first_part_by_name_and_duplicate_delivery(ingested):
    lines, _ = ingested
    assert lines[("b.xlsx", 2)]["Quantity"] == 1000.0
    assert len([k for k in lines if k[0] == "a.xlsx"]) == 2
    assert len(lines) == 3


def test_missing_headers_reject_the_file(ingested):
    lines, rejected = ingested
    assert not [k for k in lines if k[0] == "c.xlsx"]
    assert [(r["file_name"], r["MissingHeaders"]) for r in rejected] == [("c.xlsx", "Country, Description")]
