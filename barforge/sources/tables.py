"""Reading the stored tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "minute_bars",
    "split_events",
    "split_pages",
    "daily_bars",
    "trading_days",
    "fundamentals",
    "quotes",
    "catalysts",
    "file_listing",
    "file_ledger",
    "split_notices",
    "feed_responses",
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a data folder."""
    return spark.read.parquet(table_path(root, name))


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    """True when the table can be found."""
    return path_exists(spark, table_path(root, name))


def _hadoop_path(spark: SparkSession, path: str):
    """A path and its file system (local, HDFS or object store)."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def content_size(spark: SparkSession, path: str) -> list[int]:
    """Number and total bytes of the files in a folder, or of a single file."""
    p, fs = _hadoop_path(spark, path)
    summary = fs.getContentSummary(p)
    return [summary.getFileCount(), summary.getLength()]


def read_text(spark: SparkSession, path: str) -> str | None:
    """The content of a small text file, None if there is none."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file; readers see the one before it or the new one, never a part."""
    jvm = spark.sparkContext._jvm
    new, fs = _hadoop_path(spark, f"{path}.new")
    stream = fs.create(new, True)
    stream.write(bytearray(text.encode()))
    stream.close()
    option = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(option, 1)
    options[0] = option.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(new, jvm.org.apache.hadoop.fs.Path(path), options)
