import datetime as dt

from pyspark.sql import functions as F

from tillroll.functions import excel_serial_to_timestamp, is_cancelled, normalize_id, parse_number, whole_days
from tillroll.functions.text import WHITESPACE


def test_whitespace_set_covers_python_strip():
    assert len(WHITESPACE) == 29
    assert " " in WHITESPACE and "　" in WHITESPACE and "\t" in WHITESPACE


def test_normalize_and_cancel_flags(spark):
    values = [" 1001", " 1002 ", None, " c1005", "A1008", "C 9", "x C1"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(normalize_id("v").alias("n"), is_cancelled("v").alias("c")).collect()
    assert [r["n"] for r in got] == ["1001", "1002", "None", "c1005", "A1008", "C 9", "x C1"]
    assert [r["c"] for r in got] == [False, False, False, True, False, True, False]


def test_parse_number_rules(spark):
    cases = {" 12 ": 12.0, "1e3": 1000.0, "1E3": 1000.0, "-0.5": -0.5, ".5": 0.5, "3.": 3.0,
             "1,000": None, "1d": None, "2f": None, "NaN": None, "two": None, "": None,
             "inf": None, "Infinity": None, "1_000": None, "1e999": None}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r["v"]: r["n"] for r in df.select("v", parse_number("v").alias("n")).collect()}
    assert got == cases


def test_excel_serials(spark):
    cases = ["40513.35138888889", "2010-12-01", "", "-1", "1e9", " 40513 "]
    df = spark.createDataFrame([(v,) for v in cases], "v string")
    got = {r["v"]: r["t"] for r in df.select("v", excel_serial_to_timestamp("v").alias("t")).collect()}
    assert got["40513.35138888889"] == dt.datetime(2010, 12, 1, 8, 26)
    assert got["2010-12-01"] is None and got[""] is None and got["1e9"] is None
    assert got["-1"] == dt.datetime(1899, 12, 29)
    assert got[" 40513 "] == dt.datetime(2010, 12, 1)


def test_whole_days_counts_24_hour_periods(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2011, 1, 1, 23), dt.datetime(2011, 1, 3, 1))], "a timestamp_ntz, b timestamp_ntz"
    )
    assert df.select(whole_days("a", "b")).first()[0] == 1
