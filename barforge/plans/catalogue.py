"""A stored catalogue of a live tree of minute files, so that later jobs open only the files they need.

The catalogue has a row for each data file with its state, schema, row count and time range, and one for
each folder without data.  Bringing it up to date lists the tree, but opens only files that are
new or changed.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.functions.columns import is_data_file_name, path_ticker, path_year
from barforge.session import ensure_utc
from barforge.sources.listing import folders_without_data, list_tree, read_footers
from barforge.sources.tables import read_text, write_text
from barforge.sources.tree import read_keyed_files

ENTRY_SCHEMA = (
    "path string, ticker string, year int, state string, rows long, first_ts timestamp, last_ts timestamp, "
    "schema_key string, size_bytes long, modified_at timestamp, opened_at timestamp"
)
COPIES = 3


def read_catalogue(spark: SparkSession, store: str) -> DataFrame:
    """The stored catalogue; empty before the first update."""
    found = read_text(spark, f"{store}/current.json")
    if found is None:
        return spark.createDataFrame([], ENTRY_SCHEMA)
    return spark.read.schema(ENTRY_SCHEMA).parquet(f"{store}/{json.loads(found)['copy']}")


def replace_catalogue(entries: DataFrame, store: str) -> DataFrame:
    """Write a whole new catalogue over the oldest of three copies, and make it the current one when it is complete."""
    spark = entries.sparkSession
    found = read_text(spark, f"{store}/current.json")
    copy = (json.loads(found)["copy"] + 1) % COPIES if found else 0
    entries.write.mode("overwrite").option("compression", "zstd").parquet(f"{store}/{copy}")
    write_text(spark, f"{store}/current.json", json.dumps({"copy": copy}))
    return read_catalogue(spark, store)


def update_catalogue(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Bring the catalogue of the tree below ``root`` up to date and return it.

    A data file's name ends in .parquet and starts with neither . nor _.  Its state is ``empty``
    (no bytes), ``damaged`` (not readable as Parquet) or ``ok``.  Entries of known files
    with the same size and time of change are kept as they are; those of files that are gone are dropped.
    """
    ensure_utc(spark)
    tree = list_tree(spark, root)
    files = tree.where(~F.col("is_folder") & is_data_file_name("path")).drop("is_folder")
    same = ["path", "size_bytes", "modified_at"]
    known = read_catalogue(spark, store).where("state <> 'folder'")
    kept = known.join(files, same, "left_semi")
    fresh = files.join(known, same, "left_anti")
    filled = fresh.where("size_bytes > 0")
    state = F.when(F.col("size_bytes") == 0, "empty").when(F.col("schema_key").isNull(), "damaged").otherwise("ok")
    opened = fresh.join(read_footers(filled, root), "path", "left").withColumn("state", state)
    opened = opened.withColumn("opened_at", F.lit(dt.datetime.now(dt.timezone.utc)))
    folders = folders_without_data(tree).drop("is_folder").withColumn("state", F.lit("folder"))
    entries = opened.unionByName(folders, allowMissingColumns=True).withColumns({"ticker": path_ticker("path"), "year": path_year("path")})
    return replace_catalogue(entries.unionByName(kept).select([f.split()[0] for f in ENTRY_SCHEMA.split(", ")]), store)


def choose_files(catalogue: DataFrame, years=None, start=None, end=None) -> DataFrame:
    """Readable files of the given path years that have bars in [start, end), from the catalogue alone."""
    chosen = catalogue.where("state = 'ok'")
    if years is not None:
        chosen = chosen.where(F.col("year").isin([int(y) for y in years]))
    if start is not None:
        chosen = chosen.where(F.col("last_ts") >= F.lit(start))
    if end is not None:
        chosen = chosen.where(F.col("first_ts") < F.lit(end))
    return chosen


def read_chosen_files(spark: SparkSession, root: str, chosen: DataFrame) -> DataFrame:
    """Raw minute rows of the chosen files, whose footers are not read again to group them."""
    return read_keyed_files(spark, chosen.select(F.concat(F.lit(root.rstrip("/") + "/"), "path").alias("path"), "schema_key"))


def tree_listing(catalogue: DataFrame) -> DataFrame:
    """The catalogue as a file listing (path, size_bytes, modified_at), for the inventory of partitions."""
    return catalogue.select("path", "size_bytes", "modified_at")
