"""Partitioned Parquet output, dynamic partition overwrite and versioned snapshots.

A snapshot dataset lives under one root::

    <root>/v=<version>/ticker=T/year=Y/part-*.parquet   data of each version
    <root>/_commits/                                    one row per completed version

A version counts as complete only once its commit row exists, and the commit
row is written after every partition of the version, so readers never pick a
half-written version.  Folders starting with ``_`` are ignored by Spark's
partition discovery, so the commit log never mixes with the data.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"


def balanced_for_partitions(df: DataFrame, partition_cols) -> DataFrame:
    """Cluster rows by the output partition columns before a partitioned write.

    Uses the ``rebalance`` hint: adaptive execution keeps each (ticker, year)
    together so it becomes one file, but splits a partition that is far larger
    than the advisory size into several tasks, so a ticker holding a large
    share of the rows is not written by a single task.
    """
    return df.hint("rebalance", *partition_cols)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols=("ticker", "year"),
    mode: str = "overwrite",
    compression: str = "zstd",
    rebalance: bool = True,
) -> None:
    """Write Parquet partitioned by ``partition_cols``.

    ``mode="overwrite"`` replaces only the partitions present in ``df``
    (dynamic partition overwrite); the others are left untouched.
    """
    out = balanced_for_partitions(df, partition_cols) if rebalance else df
    (
        out.write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", compression)
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def version_path(root: str, version: str) -> str:
    return os.path.join(root, f"v={version}")


def commit_version(spark: SparkSession, root: str, version: str, rows: int | None = None, note: str = "") -> None:
    """Record ``version`` as complete (append one row to the commit log)."""
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    record = spark.createDataFrame(
        [(version, now, rows, note)], "version string, committed_at timestamp, rows bigint, note string"
    )
    record.coalesce(1).write.mode("append").parquet(os.path.join(root, COMMITS))


def committed_versions(spark: SparkSession, root: str) -> DataFrame:
    """The commit log of a snapshot root (empty if nothing was committed)."""
    from barforge.sources.tables import path_exists

    path = os.path.join(root, COMMITS)
    if not path_exists(spark, path):
        return spark.createDataFrame([], "version string, committed_at timestamp, rows bigint, note string")
    return spark.read.parquet(path)


def latest_version(spark: SparkSession, root: str) -> str:
    """Greatest committed version name; an error when none is committed."""
    row = committed_versions(spark, root).agg(F.max("version").alias("v")).first()
    if row is None or row["v"] is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return row["v"]


def write_snapshot(
    df: DataFrame,
    root: str,
    version: str,
    partition_cols=("ticker", "year"),
    note: str = "",
) -> str:
    """Write ``df`` as version ``version`` of a snapshot root, then commit it.

    Rewriting an existing version replaces only the partitions present in
    ``df``.  Older versions stay intact.
    """
    path = version_path(root, version)
    write_partitioned(df, path, partition_cols)
    commit_version(df.sparkSession, root, version, note=note)
    return path


def read_snapshot(spark: SparkSession, root: str, version: str | None = None, schema: str | None = None) -> DataFrame:
    """Read one version of a snapshot root (the latest committed one by default)."""
    v = version or latest_version(spark, root)
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(version_path(root, v))
