"""Reading a raw minute-file tree (``.../ticker=T/year=Y/*.parquet``) as raw minute rows.

Files written over years by different writers drift: a column may be missing
(often the ticker, which the path carries) or stored as another type (an
integer volume).  Spark's Parquet reader fills absent columns with NULL but
refuses a file whose column type differs from the declared one, and a schema
merge fails on long against double.  So the tree is read in groups of files
that share a footer schema:

1. the data files are listed with the ``binaryFile`` source, selecting only
   path, size and modification time, so no file content is read;
2. each file's footer is read on the executors (``mapInPandas`` with
   PyArrow), giving one schema key per file;
3. each group of files with one key is read with its own schema, with the
   file path, the row position in the file and the modification time taken
   from Spark's hidden ``_metadata`` column;
4. the groups are stacked by column name (:func:`union_by_name`), which casts
   every known column to its canonical type.

The result has the columns of the raw minute table, so every query of the
library runs on it.  Partition discovery is switched off (recursive lookup),
so ``ticker=0700`` stays the text ``0700`` and mixed folder depths do not
fail; ticker and year come from the path as everywhere else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.functions.columns import is_data_file_name, path_year
from barforge.sources.minute import union_by_name
from barforge.sources.tables import path_exists


def list_ticker_folders(spark: SparkSession, root: str) -> list[str]:
    """The ``ticker=`` folders directly under ``root``, sorted (one directory listing, no recursion)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(
        st.getPath().toString() for st in fs.listStatus(path) if st.isDirectory() and st.getPath().getName().startswith("ticker=")
    )


def list_data_files(spark: SparkSession, root) -> DataFrame:
    """(path, size_bytes, modified_at) of every non-empty Parquet data file under ``root`` (a path or a list)."""
    roots = [root] if isinstance(root, str) else list(root)
    listed = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(roots)
        .select("path", F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))
    )
    return listed.where(is_data_file_name("path") & (F.col("size_bytes") > 0))


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _footer_keys(batches):
    import pandas as pd
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq

    for batch in batches:
        keys = []
        for p in batch["path"]:
            try:
                if p.startswith("file:") or "://" not in p:
                    schema = pq.read_schema(_local(p).replace("///", "/"))
                else:
                    fs, inner = pafs.FileSystem.from_uri(p)
                    with fs.open_input_file(inner) as f:
                        schema = pq.read_schema(f)
                keys.append(";".join(f"{fld.name}:{fld.type}" for fld in schema))
            except Exception:
                keys.append(None)
        yield pd.DataFrame({"path": batch["path"], "schema_key": keys})


def file_schemas(files: DataFrame) -> DataFrame:
    """(path, schema_key) per file, read from the footers on the executors; NULL for an unreadable file."""
    return files.select("path").mapInPandas(_footer_keys, "path string, schema_key string")


def _read_group(spark: SparkSession, paths: list[str]) -> DataFrame:
    df = spark.read.parquet(*paths)
    return df.select(
        F.col("_metadata.file_path").alias("src_file"),
        F.col("_metadata.row_index").cast("int").alias("src_row"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        *[F.col(c) for c in df.columns],
    )


def read_keyed_files(spark: SparkSession, keyed: DataFrame) -> DataFrame:
    """Raw minute rows of files given as (path, schema_key), stacked by column name.

    The paths reach the driver once, as Spark's file index would hold the same paths for any read of them.
    """
    groups: dict[str, list[str]] = {}
    for r in keyed.collect():
        groups.setdefault(r["schema_key"], []).append(r["path"])
    if not groups:
        raise FileNotFoundError("no readable Parquet data files to read")
    return union_by_name([_read_group(spark, groups[k]) for k in sorted(groups)])


def read_minute_tree(spark: SparkSession, root, compacted_root: str | None = None, years=None) -> DataFrame:
    """Raw minute rows of a file tree (or of a list of its folders), in the shape of the raw minute table.

    Reads ``compacted_root`` instead of ``root`` when it exists.  With ``years``, only files whose
    path has one of these years are opened.  Unreadable
    files are left out here; :func:`file_schemas` lists them (NULL key).  A tree that is read often
    is better read through its catalogue (:mod:`barforge.plans.catalogue`), which keeps the footers.
    """
    base = compacted_root if compacted_root and path_exists(spark, compacted_root) else root
    files = list_data_files(spark, base)
    if years is not None:
        files = files.where(path_year("path").isin([int(y) for y in years]))
    return read_keyed_files(spark, file_schemas(files).where(F.col("schema_key").isNotNull()))


def footer_issues(schemas: DataFrame) -> DataFrame:
    """(id, issue, detail) per file from its footer, in the shape of the row-level conformance check.

    ``unreadable``: the footer could not be read.  ``no_ts``: no ``ts``
    column.  ``no_ticker``: neither a ``ticker`` column nor a ``ticker=``
    folder.  ``missing_columns``: OHLCV columns the file lacks, listed in
    ``detail``.  Only footers are read, so the check costs one small read
    per file whatever the file sizes.
    """
    from barforge.functions.columns import OHLCV_COLUMNS, path_ticker

    key = F.col("schema_key")
    names = F.coalesce(F.transform(F.split(key, ";"), lambda x: F.split(x, ":")[0]), F.array().cast("array<string>"))
    readable = key.isNotNull()
    missing = F.array_except(F.array(*[F.lit(c) for c in OHLCV_COLUMNS]), names)

    def issue(cond, name, detail=F.lit("")):
        return F.when(cond, F.struct(F.lit(name).alias("issue"), detail.alias("detail")))

    found = F.array_compact(
        F.array(
            issue(~readable, "unreadable"),
            issue(readable & ~F.array_contains(names, "ts"), "no_ts"),
            issue(readable & ~F.array_contains(names, "ticker") & path_ticker("path").isNull(), "no_ticker"),
            issue(readable & (F.size(missing) > 0), "missing_columns", F.concat_ws(",", missing)),
        )
    )
    # one pass over the footers: every file's issues are exploded from one array
    return schemas.select(F.col("path").alias("id"), F.explode(found).alias("i")).select("id", "i.issue", "i.detail")
