"""Clean minute bars stored in buckets, so that jobs by ticker and day read them without a shuffle.

Cleaning shuffles every raw bar.  A stored table does that once: bars of one ticker and exchange date lie in one
bucket, and Spark knows it, so rollups, joins and windows by ticker and date need no exchange.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from barforge.sources.tables import content_size, read_text, table_path, write_text

CLEAN_SCHEMA = (
    "ticker string, ts timestamp, open double, high double, low double, close double, volume double, year int, date date"
)
BUCKETED_BY = ("ticker", "date")


def save_clean_bars(bars: DataFrame, root: str, store: str | None = None, buckets: int | None = None) -> str:
    """Store the deduplicated ``bars`` of data folder ``root``, by default inside it, and return where.

    Each run writes a new version and names it in ``current.json`` when it is complete, so jobs that
    read the one before can finish; older versions can be deleted once none does.  ``buckets`` is also the
    number of tasks that read the table; by default it is the number of shuffle partitions.
    """
    spark = bars.sparkSession
    store = store or default_store(root)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    version, name = f"{store}/{uuid.uuid4().hex}", f"clean_bars_{uuid.uuid4().hex}"
    raw_size = content_size(spark, table_path(root, "minute_bars"))
    columns = [f.split()[0] for f in CLEAN_SCHEMA.split(", ")]
    placed = bars.select(columns).repartition(buckets, *BUCKETED_BY)
    writer = placed.write.format("parquet").option("compression", "zstd").option("path", version)
    writer.bucketBy(buckets, *BUCKETED_BY).sortBy(*BUCKETED_BY, "ts").saveAsTable(name)
    spark.sql(f"DROP TABLE {name}")  # the session's entry; the files stay
    write_text(spark, f"{store}/current.json", json.dumps({"version": version, "buckets": buckets, "raw_size": raw_size}))
    return store


def default_store(root: str) -> str:
    return f"{root.rstrip('/')}/clean_bars"


def stored_clean_bars(spark: SparkSession, root: str, store: str | None = None) -> DataFrame | None:
    """The stored clean bars of a data folder; None if there are none or raw bars were added or removed since."""
    found = read_text(spark, f"{store or default_store(root)}/current.json")
    if found is None:
        return None
    current = json.loads(found)
    if current["raw_size"] != content_size(spark, table_path(root, "minute_bars")):
        return None
    name = f"clean_bars_{current['version'].rsplit('/', 1)[1]}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({CLEAN_SCHEMA}) USING parquet CLUSTERED BY ({', '.join(BUCKETED_BY)}) "
        f"INTO {current['buckets']} BUCKETS LOCATION '{current['version']}'"
    )
    return spark.table(name)
