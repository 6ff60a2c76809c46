"""Session helpers shared by every job."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

EXCHANGE_TZ = "America/New_York"


def build_session(master: str = "local[*]", app: str = "barforge", shuffle_partitions: int = 8) -> SparkSession:
    """A session configured the way the jobs expect it (UTC clock, AQE on, no UI)."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC.

    Bars carry UTC instants; the exchange-local calendar is derived with
    ``from_utc_timestamp``, which is only right when the session zone is UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def materialize(df):
    """Cut the lineage of a table that several jobs read.

    Writes a reliable checkpoint into the session's shared checkpoint folder
    when one is named; otherwise persists to memory and disk, which Spark
    rebuilds from lineage if an executor is lost.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    from pyspark import StorageLevel

    return df.persist(StorageLevel.MEMORY_AND_DISK)


def store_step(df):
    """The table that one step of a loop hands to the next, written to the session's checkpoint folder.

    A checkpoint keeps the size that the planner had estimated, and the estimate for a join is the
    product of both sides.  In a loop of joins that number gets three times as many digits in each
    step, until it fills the driver's memory.  A table read from files has the size of its files.
    Without a checkpoint folder the table is materialized.
    """
    folder = df.sparkSession.sparkContext.getCheckpointDir()
    if not folder:
        return materialize(df)
    path = f"{folder}/step-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
