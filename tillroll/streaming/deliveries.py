"""Incremental ingestion of workbook deliveries, resumable after any stop.

State lives in one folder:

* ``lines/batch=<n>``   typed lines of the files first ingested by batch n;
* ``rejected/batch=<n>`` files of batch n that lack required headers;
* ``log/batch=<n>``     the deliveries batch n covered, written last, as one file.

A batch is committed when its log entry exists. A restart reads the log, takes
the deliveries after the last committed one (by delivery time, then id) and
rewrites any half-written batch folder from scratch, so no file is lost or
ingested twice. A batch ends at ``batch_size`` deliveries or ``batch_bytes`` bytes
of files, whichever comes first; only its delivery records are read to the driver.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.storage import read_stored
from tillroll.sources import workbook
from tillroll.sources.workbook import LINE_COLUMNS

LOG_SCHEMA = "delivery_id bigint, file_name string, delivered_at timestamp_ntz, ingested boolean"
LINES_SCHEMA = ("InvoiceNo string, StockCode string, Description string, Quantity double, "
                "InvoiceDate timestamp_ntz, UnitPrice double, CustomerID double, Country string, "
                "file_name string, row_num bigint")


def _log(spark: SparkSession, base: str) -> DataFrame:
    return read_stored(spark, f"{base}/log", f"{LOG_SCHEMA}, batch int")


def ingest_deliveries(
    spark: SparkSession, cells: DataFrame, strings: DataFrame, files: DataFrame, base: str,
    batch_size: int = 1000, max_batches: int | None = None, batch_bytes: int = 256 << 20,
) -> int:
    """Process pending deliveries in order; returns the number of batches run."""
    done = 0
    while max_batches is None or done < max_batches:
        log = _log(spark, base)
        last = log.agg(F.max("batch")).first()[0]
        number = 0 if last is None else last + 1
        batch = (
            files.join(log.select("delivery_id"), "delivery_id", "left_anti")
            .select("delivery_id", "file_name", "delivered_at", "byte_size")
            .orderBy("delivered_at", "delivery_id")
            .limit(batch_size)
            .collect()
        )
        before = accumulate((r["byte_size"] for r in batch), initial=0)
        batch = [r for r, size in zip(batch, before) if size < batch_bytes]
        if not batch:
            break
        names = sorted({r["file_name"] for r in batch})
        seen = log.where(F.col("ingested") & F.col("file_name").isin(names)).select("file_name").distinct()
        new = set(names) - {r["file_name"] for r in seen.collect()}
        # Names as literals reach the scans, which then skip what holds none of them.
        own = F.col("file_name").isin(sorted(new))
        result = workbook.ingest(cells.where(own), strings.where(own), files.where(own))
        result.lines.select(*LINE_COLUMNS).write.mode("overwrite").parquet(f"{base}/lines/batch={number}")
        result.rejected.write.mode("overwrite").parquet(f"{base}/rejected/batch={number}")
        # The first delivery of a file in this batch marks it ingested; repeats do not.
        entries = []
        for r in batch:
            entries.append((*r[:3], r["file_name"] in new))
            new.discard(r["file_name"])
        # One file: the log of a batch is there as a whole or not at all.
        spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{base}/log/batch={number}")
        done += 1
    return done


def ingested_lines(spark: SparkSession, base: str) -> DataFrame:
    """All lines ingested so far, from committed batches only."""
    lines = read_stored(spark, f"{base}/lines", f"{LINES_SCHEMA}, batch int")
    return lines.join(_log(spark, base).select("batch").distinct(), "batch", "left_semi").select(*LINE_COLUMNS)
