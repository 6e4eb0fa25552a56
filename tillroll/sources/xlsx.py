"""Delivered ``.xlsx`` files to the cell, shared-string and delivery tables.

Deliveries come as rows that hold the files' bytes, or as files of a folder. They are decoded on the
executors with the standard library's ``zipfile`` and an incremental XML parser: worksheet rows are
streamed, never held whole. A workbook cannot be split, so each file (and its shared strings) must fit
one task; parallelism comes from the number of files. Decode once, then ingest from the resulting
tables (:mod:`tillroll.sources.workbook`).

Every delivery is checked before any is decoded. One that broke off, is damaged or holds no worksheet
is reported and yields nothing else, and a file that arrives again is read from its first readable
delivery.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from xml.etree import ElementTree
from xml.parsers import expat

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.ranking import with_global_rank
from tillroll.functions.storage import reliable_checkpoint

_SHEET = re.compile(r"^xl/worksheets/sheet[^/]*\.xml$")
_STRINGS = "xl/sharedStrings.xml"
_XML = (".xml", ".rels", ".vml")
_DAMAGE = (zipfile.BadZipFile, zlib.error, expat.ExpatError, EOFError, NotImplementedError, RuntimeError, OSError, ValueError)

CHECKED_SCHEMA = "delivery_id bigint, sheet_parts array<string>, problem string"
DECODED_SCHEMA = (
    "file_name string, sheet_part string, row_num bigint, cell_ref string, cell_type string, "
    "value string, string_index bigint, runs array<string>"
)
_ROWS_AT_ONCE = 50_000


@dataclass
class WorkbookTables:
    cells: DataFrame
    strings: DataFrame
    files: DataFrame
    unreadable: DataFrame


def sheet_parts(content: bytes | None) -> list[str]:
    """The worksheet parts of a workbook that is whole; raises for others."""
    if content is None:
        raise ValueError("no content")
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        for name in book.namelist():
            with book.open(name) as part:
                if name.endswith(_XML):
                    expat.ParserCreate().ParseFile(part)
                while part.read(1 << 20):  # to the end, where the checksum is compared
                    pass
        parts = sorted(n for n in book.namelist() if _SHEET.match(n))
    if not parts:
        raise ValueError("no worksheet")
    return parts


def _check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for delivery, content in zip(batch["delivery_id"], batch["content"]):
            try:
                rows.append((delivery, sheet_parts(content), None))
            except _DAMAGE as e:
                rows.append((delivery, None, f"{type(e).__name__}: {e}"))
        yield pd.DataFrame(rows, columns=["delivery_id", "sheet_parts", "problem"])


def _text_runs(element) -> list[str]:
    """Text runs of a shared string."""
    runs = [r.findtext("{*}t") or "" for r in element.findall("{*}r")]
    return runs or [element.findtext("{*}t") or ""]


def _value(cell) -> str | None:
    """Text of an inline string, or of the value element of other cells."""
    if cell.get("t") != "inlineStr":
        return cell.findtext("{*}v") or None
    inline = cell.find("{*}is")
    return None if inline is None else "".join(t.text or "" for t in inline.findall(".//{*}t"))


def _decode(name: str, content: bytes) -> Iterator[tuple]:
    """Shared strings and cells of a workbook, as rows of DECODED_SCHEMA."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        names = book.namelist()
        if _STRINGS in names:
            with book.open(_STRINGS) as part:
                index = 0
                for _, item in ElementTree.iterparse(part):
                    if item.tag.endswith("}si"):
                        yield name, None, None, None, None, None, index, _text_runs(item)
                        index += 1
                        item.clear()
        for sheet in sorted(n for n in names if _SHEET.match(n)):
            with book.open(sheet) as part:
                number = 0
                for _, row in ElementTree.iterparse(part):
                    if not row.tag.endswith("}row"):
                        continue
                    # A row without a number follows the one before.
                    number = int(row.get("r")) if (row.get("r") or "").isdecimal() else number + 1
                    for cell in row.findall("{*}c"):
                        yield name, sheet, number, cell.get("r"), cell.get("t"), _value(cell), None, None
                    row.clear()


def _decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [c.split()[0] for c in DECODED_SCHEMA.split(", ")]
    rows = []
    for batch in batches:
        for name, content in zip(batch["file_name"], batch["content"]):
            for row in _decode(name, content):
                rows.append(row)
                if len(rows) == _ROWS_AT_ONCE:
                    yield pd.DataFrame(rows, columns=columns, dtype=object)
                    rows = []
    if rows:
        yield pd.DataFrame(rows, columns=columns, dtype=object)


def read_packages(packages: DataFrame) -> WorkbookTables:
    """Decode deliveries: rows with delivery_id, file_name, delivered_at and content (the file's bytes).

    ``files`` lists all readable deliveries, ``unreadable`` the others with what is wrong with them.
    ``cells`` and ``strings`` have each file once, from its earliest readable delivery."""
    known = packages.select("delivery_id", "file_name", "delivered_at", F.length("content").cast("bigint").alias("byte_size"))
    checked = reliable_checkpoint(packages.select("delivery_id", "content").mapInPandas(_check, CHECKED_SCHEMA))
    deliveries = reliable_checkpoint(known.join(checked, "delivery_id"))
    files = deliveries.where("problem IS NULL").drop("problem")
    first = files.groupBy("file_name").agg(F.min_by("delivery_id", F.struct("delivered_at", "delivery_id")).alias("delivery_id"))
    chosen = packages.join(first.select("delivery_id"), "delivery_id", "left_semi")
    decoded = reliable_checkpoint(chosen.select("file_name", "content").mapInPandas(_decoded, DECODED_SCHEMA))
    return WorkbookTables(
        decoded.where("sheet_part IS NOT NULL").select("file_name", "sheet_part", "row_num", "cell_ref", "cell_type", "value"),
        decoded.where("string_index IS NOT NULL").select("file_name", "string_index", "runs"),
        files,
        deliveries.where("problem IS NOT NULL").select("delivery_id", "file_name", "delivered_at", "byte_size", "problem"),
    )


def read_workbooks(spark: SparkSession, folder: str) -> WorkbookTables:
    """Decode every ``.xlsx`` below ``folder``.

    File names are relative to ``folder``; the delivery time is the file's
    modification time and the delivery id follows (time, name) order.
    """
    raw = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true").load(folder)
    )
    qualified = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = qualified.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = str(fs.makeQualified(qualified))
    found = raw.select("path", F.col("modificationTime").cast("timestamp_ntz").alias("delivered_at"))
    numbered = with_global_rank(found, [F.col("delivered_at"), F.col("path")], "delivery_id")
    name = F.expr(f"substring(path, {len(prefix.rstrip('/')) + 2})").alias("file_name")
    return read_packages(raw.select("path", "content").join(numbered, "path").select("delivery_id", name, "delivered_at", "content"))
