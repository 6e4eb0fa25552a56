"""Writing result tables: Parquet datasets and headed CSV folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# CSV options that keep text as it is: padding survives, embedded quotes are
# doubled, and timestamps are written without fractions or zone.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "nullValue": "",
}


def write_parquet(df: DataFrame, path: str) -> str:
    """Write ``df`` as a Parquet dataset at ``path``, replacing earlier output."""
    df.write.mode("overwrite").parquet(path)
    return path


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and continue from the written table, cutting the lineage."""
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as a headed CSV folder at ``path``, replacing earlier output."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a folder written by :func:`write_csv` back with its schema."""
    return spark.read.options(**CSV_OPTIONS).option("multiLine", "true").schema(schema).csv(path)


def manifest(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    """A (TableName, Rows) frame of what was written."""
    return spark.createDataFrame(counts, "TableName string, Rows bigint")
