"""Listing a tree of minute files and reading their footers, spread over the executors."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.functions.columns import is_data_file_name
from barforge.session import materialize

LISTED = "path string, is_folder boolean, size_bytes long, modified_at timestamp"
FOOTER = "path string, schema_key string, rows long, first_ts timestamp, last_ts timestamp"


def file_system(root: str):
    """The PyArrow file system of a root path, and the root's path inside it."""
    from pyarrow.fs import FileSystem

    if "://" not in root:
        root = "/" + root.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(root)


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every file and folder below ``root`` with its path relative to it; a folder's path ends in /.

    Each level of folders is listed by one Spark job, one folder at a time in a task, so neither the
    driver nor a single task ever holds the tree.  Empty folders are found too.
    """

    def children(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow.fs import FileSelector, FileType

        fs, base = file_system(root)
        for batch in batches:
            for folder in batch["path"]:
                found = fs.get_file_info(FileSelector(f"{base}/{folder}".rstrip("/")))
                is_folder = [f.type == FileType.Directory for f in found]
                yield pd.DataFrame({
                    "path": [f"{folder}{f.base_name}{'/' if d else ''}" for f, d in zip(found, is_folder)],
                    "is_folder": is_folder,
                    "size_bytes": [0 if d else f.size for f, d in zip(found, is_folder)],
                    "modified_at": pd.to_datetime([f.mtime_ns // 1000 for f in found], unit="us", utc=True).as_unit("us"),
                }).astype({"path": "str", "is_folder": "bool", "size_bytes": "int64"})

    level = spark.createDataFrame([("",)], "path string")
    tree = None
    while tree is None or not level.isEmpty():
        listed = materialize(level.mapInPandas(children, LISTED))
        tree = listed if tree is None else tree.union(listed)
        level = listed.where("is_folder").select("path").repartition("path")
    return tree


def times_of(file) -> tuple:
    """The lowest and highest ``ts`` of an open Parquet file, from its footer if that holds them.

    Times stored as text or as nanoseconds since the epoch are read from the column.
    """
    import pyarrow as pa
    import pyarrow.parquet as pq

    schema = file.schema_arrow
    if "ts" not in schema.names:
        return None, None
    if pa.types.is_timestamp(schema.field("ts").type):
        at = next(i for i in range(file.metadata.num_columns) if file.metadata.schema.column(i).path == "ts")
        stats = [file.metadata.row_group(g).column(at).statistics for g in range(file.num_row_groups)]
        if all(s is not None and s.has_null_count and (s.has_min_max or s.null_count == g_rows) for s, g_rows in
               zip(stats, (file.metadata.row_group(g).num_rows for g in range(file.num_row_groups)))):
            ends = [pd.Timestamp(v) for s in stats if s.has_min_max for v in (s.min, s.max)]
            ends = [t.tz_localize("UTC") if t.tzinfo is None else t for t in ends]
            return (min(ends), max(ends)) if ends else (None, None)
    values = pd.to_datetime(file.read(["ts"])["ts"].to_pandas(), errors="coerce", utc=True)
    return (values.min(), values.max()) if values.notna().any() else (None, None)


def read_footers(files: DataFrame, root: str) -> DataFrame:
    """Schema, row count and time range of each file in ``files`` (path); a file that is not Parquet has no schema_key."""

    def footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pyarrow as pa
        import pyarrow.parquet as pq

        fs, base = file_system(root)
        for batch in batches:
            found = []
            for path in batch["path"]:
                try:
                    with fs.open_input_file(f"{base}/{path}") as stream:
                        file = pq.ParquetFile(stream)
                        key = ";".join(f"{f.name}:{f.type}" for f in file.schema_arrow)
                        found.append((path, key, file.metadata.num_rows, *times_of(file)))
                except pa.ArrowInvalid:
                    found.append((path, None, None, None, None))
            out = pd.DataFrame(found, columns=[f.split()[0] for f in FOOTER.split(", ")])
            for c in ("first_ts", "last_ts"):
                out[c] = pd.to_datetime(out[c], utc=True).dt.as_unit("us")
            yield out.astype({"rows": "Int64"})

    return files.select("path").mapInPandas(footers, FOOTER)


def folders_without_data(tree: DataFrame) -> DataFrame:
    """Folders of a listed tree that have no data file in or below them."""
    parts = F.split("path", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda n: F.concat(F.array_join(F.slice(parts, F.lit(1), n), "/"), F.lit("/")))
    data = tree.where(~F.col("is_folder") & is_data_file_name("path") & F.contains("path", F.lit("/")))
    return tree.where("is_folder").join(data.select(F.explode(above).alias("path")).distinct(), "path", "left_anti")
