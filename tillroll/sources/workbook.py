"""Workbook deliveries to typed transaction lines.

A delivered workbook arrives as its worksheet cells (one row per non-empty
cell), its shared-string list and a delivery record. Ingestion is a handful of
joins and one grouped pivot, all keyed by file:

1. the first worksheet part of each file (smallest part name, so
   ``sheet10.xml`` sorts before ``sheet2.xml``);
2. cell text: shared-string cells take the concatenated runs of their string,
   other cells their value; a cell without a reference is ignored;
3. row 1 names the columns (stripped text); a file lacking one of the eight
   transaction names is rejected whole;
4. each later row with a cell becomes one line, typed by the loader's rules.

A frequently repeated shared string (a country, a product) makes one join key
very common on the cell side; adaptive execution splits such skewed join
partitions, and the shared-string side holds one row per key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import excel_serial_to_timestamp, parse_number
from tillroll.functions.text import normalize_id, strip_text
from tillroll.sources.transactions import TRANSACTION_NAMES

LINE_COLUMNS = [*TRANSACTION_NAMES, "file_name", "row_num"]


@dataclass
class Ingested:
    lines: DataFrame
    rejected: DataFrame


def column_index(ref: F.Column) -> F.Column:
    """1-based column number of a cell reference ('C17' -> 3, 'AB5' -> 28)."""
    letters = F.regexp_extract(F.upper(ref), r"^([A-Z]+)", 1)
    return F.aggregate(
        F.split(letters, ""),
        F.lit(0).cast("long"),
        lambda acc, ch: F.when(ch == "", acc).otherwise(acc * 26 + F.ascii(ch) - 64),
    )


def first_parts(files: DataFrame) -> DataFrame:
    """(file_name, sheet_part) of each delivered file's first worksheet part."""
    return files.groupBy("file_name").agg(F.min(F.array_min("sheet_parts")).alias("sheet_part"))


def cell_text(cells: DataFrame, strings: DataFrame) -> DataFrame:
    """Cells of the chosen parts with their text and column number."""
    shared = (
        strings.dropDuplicates(["file_name", "string_index"])
        .select("file_name", F.col("string_index").alias("_si"), F.array_join("runs", "").alias("_shared"))
    )
    read = cells.where(F.col("cell_ref").isNotNull()).withColumn("_col", column_index(F.col("cell_ref")))
    is_shared = F.coalesce(F.col("cell_type") == "s", F.lit(False))
    looked_up = read.where(is_shared).withColumn("_si", F.col("value").try_cast("long")).join(shared, ["file_name", "_si"], "left")
    # Other cells hold their text and take no part in the join.
    return looked_up.select("file_name", "row_num", "_col", F.col("_shared").alias("text")).union(
        read.where(~is_shared).select("file_name", "row_num", "_col", "value"))


def ingest(cells: DataFrame, strings: DataFrame, files: DataFrame) -> Ingested:
    """Typed lines of every accepted file and the list of rejected files."""
    parts = first_parts(files)
    chosen = cells.join(parts, ["file_name", "sheet_part"], "left_semi")
    texts = cell_text(chosen, strings)
    headers = (
        texts.where(F.col("row_num") == 1)
        .select("file_name", "_col", strip_text("text").alias("name"))
        .where(F.col("name").isin(TRANSACTION_NAMES))
        .groupBy("file_name", "name")
        .agg(F.min("_col").alias("_col"))
    )
    found = headers.groupBy("file_name").agg(F.collect_set("name").alias("found"))
    required = F.array(*[F.lit(n) for n in TRANSACTION_NAMES])
    status = parts.select("file_name").join(found, "file_name", "left").select(
        "file_name",
        F.array_sort(F.array_except(required, F.coalesce("found", F.array().cast("array<string>")))).alias("missing"),
    )
    rejected = status.where(F.size("missing") > 0).select(
        "file_name", F.array_join("missing", ", ").alias("MissingHeaders")
    )
    accepted = status.where(F.size("missing") == 0).select("file_name")
    data = texts.where(F.col("row_num") >= 2).join(accepted, "file_name", "left_semi")
    named = data.join(headers, ["file_name", "_col"], "left")
    rows = named.groupBy("file_name", "row_num").agg(
        *[F.max(F.when(F.col("name") == n, F.col("text"))).alias(n) for n in TRANSACTION_NAMES]
    )
    # Rows whose cells all lack a reference still count as data rows.
    ref_less = (
        chosen.where(F.col("cell_ref").isNull() & (F.col("row_num") >= 2))
        .join(accepted, "file_name", "left_semi")
        .select("file_name", "row_num")
        .distinct()
    )
    rows = rows.unionByName(ref_less, allowMissingColumns=True).groupBy("file_name", "row_num").agg(
        *[F.max(n).alias(n) for n in TRANSACTION_NAMES]
    )
    lines = rows.select(
        normalize_id("InvoiceNo").alias("InvoiceNo"),
        normalize_id("StockCode").alias("StockCode"),
        F.col("Description"),
        parse_number("Quantity").alias("Quantity"),
        excel_serial_to_timestamp("InvoiceDate").alias("InvoiceDate"),
        parse_number("UnitPrice").alias("UnitPrice"),
        parse_number("CustomerID").alias("CustomerID"),
        F.col("Country"),
        "file_name",
        F.col("row_num").cast("long").alias("row_num"),
    )
    return Ingested(lines, rejected)


def numeric_cells(cells: DataFrame) -> DataFrame:
    """Distinct non-shared-string cell values with the number they read as."""
    values = cells.where((F.col("cell_type").isNull() | (F.col("cell_type") != "s")) & F.col("value").isNotNull())
    return values.select("value").distinct().select("value", parse_number("value").alias("number"))


def date_cells(cells: DataFrame) -> DataFrame:
    """Distinct numeric-cell values with the timestamp they read as."""
    values = cells.where((F.col("cell_type").isNull() | (F.col("cell_type") == "n")) & F.col("value").isNotNull())
    return values.select("value").distinct().select("value", excel_serial_to_timestamp("value").alias("as_timestamp"))
