"""Named jobs over workbook deliveries: cell parsing and ingestion."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numbers import DECIMAL_PATTERN
from tillroll.plans.common import WHITESPACE_SQL, job_dir
from tillroll.sources import workbook, xlsx
from tillroll.sources.export import write_and_reload, write_parquet
from tillroll.sources.transactions import read_table

log = logging.getLogger(__name__)

CELLS, STRINGS, FILES = "workbook_cells", "shared_strings", "workbook_files"
PACKAGES = "workbook_packages"


def _tables(spark: SparkSession, tables_dir: str):
    return (read_table(spark, tables_dir, CELLS), read_table(spark, tables_dir, STRINGS),
            read_table(spark, tables_dir, FILES))


def raw_workbook_scan(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unpack delivered workbook files; returns their cells.

    Writes the cell, shared-string and delivery tables under the names that the ingestion jobs read,
    so these can run on the output folder, and ``unreadable_deliveries`` with what is wrong with each.
    """
    base = job_dir(spark, "raw_workbook_scan", out_dir, tables_dir)
    found = xlsx.read_packages(read_table(spark, tables_dir, PACKAGES))
    write_parquet(found.strings, f"{base}/{STRINGS}.parquet")
    write_parquet(found.files, f"{base}/{FILES}.parquet")
    unreadable = write_and_reload(found.unreadable, f"{base}/unreadable_deliveries")
    log.warning("%d deliveries are unreadable; see %s/unreadable_deliveries", unreadable.count(), base)
    return write_and_reload(found.cells, f"{base}/{CELLS}.parquet")


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct numeric cell texts with the number the loader reads."""
    return workbook.numeric_cells(read_table(spark, tables_dir, CELLS))


def coerce_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct numeric cell texts read as day serials."""
    return workbook.date_cells(read_table(spark, tables_dir, CELLS))


def workbook_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write typed lines of every delivered file and the rejected-file report.

    A file delivered twice is ingested once; a file lacking a required header
    yields no lines and is listed with its missing header names.
    """
    base = job_dir(spark, "workbook_ingest", out_dir, tables_dir)
    result = workbook.ingest(*_tables(spark, tables_dir))
    rejected = write_and_reload(result.rejected, f"{base}/rejected_files")
    log.warning("%d workbooks rejected; see %s/rejected_files", rejected.count(), base)
    return write_and_reload(result.lines, f"{base}/lines")


def incremental_workbook_ingest(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, batch_size: int = 1000,
    max_batches: int | None = None, batch_bytes: int = 256 << 20,
) -> DataFrame:
    """Ingest deliveries in arrival order, batch by batch, resumable.

    See :func:`tillroll.streaming.deliveries.ingest_deliveries`.
    """
    from tillroll.streaming.deliveries import ingest_deliveries, ingested_lines

    base = job_dir(spark, "incremental_workbook_ingest", state_dir, tables_dir)
    cells, strings, files = _tables(spark, tables_dir)
    ingest_deliveries(spark, cells, strings, files, base, batch_size=batch_size, max_batches=max_batches, batch_bytes=batch_bytes)
    return ingested_lines(spark, base)


# --- expected results as DuckDB SQL, used by the tests -------------------------

_NUMBER = (
    f"CASE WHEN regexp_full_match(trim(value, {WHITESPACE_SQL}), '{DECIMAL_PATTERN[1:-1]}') "
    f"AND isfinite(TRY_CAST(trim(value, {WHITESPACE_SQL}) AS DOUBLE)) "
    f"THEN TRY_CAST(trim(value, {WHITESPACE_SQL}) AS DOUBLE) END"
)

COERCE_NUMERIC_SQL = f"""
SELECT value, {_NUMBER} AS number
FROM (SELECT DISTINCT value FROM workbook_cells
      WHERE (cell_type IS NULL OR cell_type <> 's') AND value IS NOT NULL)
"""

COERCE_DATES_SQL = f"""
SELECT value, CASE WHEN year(ts) BETWEEN 1677 AND 2262 THEN ts END AS as_timestamp
FROM (
  SELECT value, CASE WHEN abs(n) < 1e6 THEN
           TIMESTAMP '1899-12-30 00:00:00' + to_seconds(CAST(round_even(n * 86400.0, 0) AS BIGINT)) END AS ts
  FROM (SELECT value, {_NUMBER} AS n
        FROM (SELECT DISTINCT value FROM workbook_cells
              WHERE (cell_type IS NULL OR cell_type = 'n') AND value IS NOT NULL))
)
"""
