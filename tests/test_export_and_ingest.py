import datetime as dt
import glob
import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from fixtures import write_tables
from tillroll.plans import workbooks
from tillroll.sources.export import read_csv, write_csv
from tillroll.sources.workbook import LINE_COLUMNS, ingest
from tillroll.streaming import deliveries as incremental


def test_csv_keeps_padding_quotes_and_timestamps(spark, scratch):
    # Made-up text values for the round trip.
    rows = [("  padded ", 'say "hi"', dt.datetime(2011, 1, 2, 3, 4, 5)), (None, "", None)]
    schema = "a string, b string, t timestamp_ntz"
    df = spark.createDataFrame(rows, schema)
    write_csv(df, f"{scratch}/out")
    back = read_csv(spark, f"{scratch}/out", schema).where(F.col("a").isNotNull()).collect()
    assert back == [df.collect()[0]]
    text = "".join(open(p).read() for p in glob.glob(f"{scratch}/out/*.csv"))
    assert '"say ""hi"""' in text and "2011-01-02 03:04:05" in text and "  padded ," in text
    # An empty text is written quoted, a null as nothing.
    assert ',"",' in text


# Made-up deliveries: three good workbooks, one of them delivered twice, and one without prices.
HEADERS = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]


def deliveries(spark):
    cells, files = [], []
    for n, name in enumerate(["a.xlsx", "b.xlsx", "bad.xlsx", "a.xlsx", "c.xlsx"]):
        files.append((n, name, dt.datetime(2011, 1, 1 + n), 10, ["xl/worksheets/sheet1.xml"]))
        if name == "a.xlsx" and n:
            continue
        rows = [HEADERS, *[[f"{n}00{i}", "A", "MUG", str(i + 1), "40544", "2.5", "7", "UK"] for i in range(3)]]
        for r, row in enumerate(rows):
            for c, value in enumerate(row):
                if name != "bad.xlsx" or c != 5:
                    cells.append((name, "xl/worksheets/sheet1.xml", r + 1, f"{'ABCDEFGH'[c]}{r + 1}", "inlineStr" if r == 0 or c in (0, 1, 2, 7) else "n", value))
    return (
        spark.createDataFrame(cells, "file_name string, sheet_part string, row_num bigint, cell_ref string, cell_type string, value string"),
        spark.createDataFrame([], "file_name string, string_index bigint, runs array<string>"),
        spark.createDataFrame(files, "delivery_id bigint, file_name string, delivered_at timestamp_ntz, byte_size bigint, sheet_parts array<string>"),
    )


@pytest.mark.parametrize("stop", ["workbook", "rejected", "log"])
def test_ingest_stopped_at_any_step_neither_loses_nor_repeats_rows(spark, scratch, monkeypatch, stop):
    tables = deliveries(spark)
    full = ingest(*tables).lines.select(*LINE_COLUMNS)
    assert full.count() == 9
    incremental.ingest_deliveries(spark, *tables, scratch, batch_size=2, max_batches=1)
    write = DataFrameWriter.parquet

    def stopped(writer, path, *args, **kw):
        if path.startswith(f"{scratch}/{stop}"):
            raise RuntimeError("stopped")
        write(writer, path, *args, **kw)

    if stop == "workbook":
        monkeypatch.setattr(incremental.workbook, "ingest", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
    monkeypatch.setattr(DataFrameWriter, "parquet", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        incremental.ingest_deliveries(spark, *tables, scratch, batch_size=2)
    monkeypatch.undo()
    incremental.ingest_deliveries(spark, *tables, scratch, batch_size=2)
    found = incremental.ingested_lines(spark, scratch)
    assert found.count() == 9 and found.exceptAll(full).count() == 0
    # The log of each batch is one file, so that it is never there in part.
    assert {len(glob.glob(f"{b}/*.parquet")) for b in glob.glob(f"{scratch}/log/batch=*")} == {1}


def test_unreadable_state_is_no_empty_state(spark, scratch):
    os.makedirs(f"{scratch}/log/batch=0")
    with open(f"{scratch}/log/batch=0/part-0.parquet", "w") as file:
        file.write("damaged")
    with pytest.raises(Exception, match="(?i)parquet"):
        incremental.ingest_deliveries(spark, *deliveries(spark), scratch)
