"""The raw minute-file tree as tables: inventory, ledger, conformance and arrival checks.

A file listing has one row per path (``path, size_bytes, modified_at``);
folders end with ``/``.  Every operator here is a join or aggregation over
that listing and the minute rows, so it scales with the number of files
rather than walking the tree on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.functions.columns import exchange_date, file_name, is_data_file_name, path_segment, path_ticker, path_year

_PARTITION_FILE = r"(?:^|/)ticker=([^/]+)/year=([^/]+)/([^/]+)$"


def parsed_listing(listing: DataFrame) -> DataFrame:
    """Listing rows with ticker, raw year segment, integer year and whether the path is a data file.

    A data file sits directly in a ``ticker=T/year=Y/`` folder and its name
    ends ``.parquet`` without a leading ``.`` or ``_``.
    """
    in_partition = F.col("path").rlike(_PARTITION_FILE)
    return listing.select(
        "path",
        "size_bytes",
        "modified_at",
        path_ticker("path").alias("ticker"),
        path_segment("path", "year").alias("year_segment"),
        path_year("path").alias("year"),
        (in_partition & is_data_file_name("path")).alias("is_data"),
    )


def data_files(listing: DataFrame) -> DataFrame:
    """Data files with content (size > 0) in an integer-year partition."""
    p = parsed_listing(listing)
    return p.where(F.col("is_data") & (F.col("size_bytes") > 0) & F.col("year").isNotNull()).select(
        "path", "ticker", "year", "size_bytes", "modified_at"
    )


def partition_inventory(listing: DataFrame) -> DataFrame:
    """One row per (ticker, integer year) folder seen in any path, with its data files and bytes."""
    p = parsed_listing(listing).where(F.col("ticker").isNotNull() & F.col("year").isNotNull())
    counted = F.col("is_data") & (F.col("size_bytes") > 0)
    return (
        p.groupBy("ticker", "year")
        .agg(
            F.count_if(counted).alias("files"),
            F.coalesce(F.sum(F.when(counted, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("bytes"),
        )
        .withColumn("empty", F.col("files") == 0)
    )


def compaction_summary(listing: DataFrame) -> DataFrame:
    """Files and non-empty partitions compaction handles, and files per partition after it."""
    inv = partition_inventory(listing)
    return inv.agg(
        F.coalesce(F.sum("files"), F.lit(0)).cast("bigint").alias("files"),
        F.count_if(F.col("files") > 0).alias("partitions"),
    ).withColumn("reduction", F.col("files") / F.greatest(F.col("partitions"), F.lit(1)).cast("double"))


def latest_file_per_ticker(listing: DataFrame) -> DataFrame:
    """Each ticker's greatest data-file path (binary order) with its year and size."""
    last = F.max(F.struct("path", "year", "size_bytes")).alias("last")
    return data_files(listing).groupBy("ticker").agg(last).select(
        "ticker", "last.path", "last.year", "last.size_bytes"
    )


def file_completeness(listing: DataFrame) -> DataFrame:
    """Ticker folders, empty ones, mean data files per non-empty folder and total MiB."""
    p = parsed_listing(listing).where(F.col("ticker").isNotNull() & F.col("path").rlike(r"^ticker="))
    counted = F.col("is_data") & (F.col("size_bytes") > 0)
    per = p.groupBy("ticker").agg(
        F.count_if(counted).alias("n"),
        F.coalesce(F.sum(F.when(counted, F.col("size_bytes"))), F.lit(0)).alias("b"),
    )
    return per.agg(
        F.count(F.lit(1)).alias("ticker_folders"),
        F.count_if(F.col("n") == 0).alias("empty_folders"),
        F.avg(F.when(F.col("n") > 0, F.col("n"))).alias("avg_files"),
        (F.coalesce(F.sum("b"), F.lit(0)) / F.lit(1048576.0)).alias("total_mib"),
    )


def unprocessed_files(listing: DataFrame, ledger: DataFrame | None, overwrite: bool = False) -> DataFrame:
    """Data files a restart must still process: those whose path is not in the ledger.

    With ``overwrite`` or without a ledger every data file is kept.  The
    anti-join is a shuffle join on path (or a broadcast when adaptive
    execution sees a small ledger).
    """
    files = data_files(listing).select("path", "ticker", "year")
    if overwrite or ledger is None:
        return files
    return files.join(ledger.select("path").distinct(), "path", "left_anti")


def run_summary(listing: DataFrame, ledger: DataFrame | None, raw: DataFrame) -> DataFrame:
    """Per data file of the listing: SKIP (in the ledger), ERROR (empty, bad year, no rows) or OK, with rows."""
    p = parsed_listing(listing).where(is_data_file_name("path"))
    per_file = raw.groupBy(F.col("src_file").alias("path")).agg(
        F.count(F.lit(1)).alias("all_rows"), F.count("ts").alias("ts_rows")
    )
    j = p.join(per_file, "path", "left")
    if ledger is not None:
        j = j.join(ledger.select("path").distinct().withColumn("in_ledger", F.lit(True)), "path", "left")
    else:
        j = j.withColumn("in_ledger", F.lit(None).cast("boolean"))
    status = (
        F.when(F.coalesce(F.col("in_ledger"), F.lit(False)), "SKIP")
        .when((F.col("size_bytes") == 0) | F.col("year").isNull() | F.col("all_rows").isNull(), "ERROR")
        .otherwise("OK")
    )
    out = j.withColumn("status", status)
    return out.select(
        "path",
        "status",
        F.when(F.col("status") == "OK", F.coalesce(F.col("ts_rows"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("rows"),
    )


def schema_conformance(raw: DataFrame, listing: DataFrame) -> DataFrame:
    """One row per issue found in the raw files: no_ts, no_ticker, bad_year, empty_file, no_rows.

    The raw rows are aggregated once per file, the listing is read once,
    and the two meet in one full outer join on the path; every file's
    issues are then exploded from one array, so neither table is read once
    per kind of issue.
    """
    per_file = raw.groupBy(F.col("src_file").alias("path")).agg(
        F.count_if(F.col("ts").isNull()).alias("null_ts"),
        F.count_if(F.col("ticker").isNull()).alias("null_ticker"),
        F.lit(True).alias("has_rows"),
    )
    files = parsed_listing(listing).where(F.col("is_data")).select(
        "path", "size_bytes", "year", "year_segment", F.lit(True).alias("listed")
    )
    j = per_file.join(files, "path", "full_outer")
    listed = F.coalesce(F.col("listed"), F.lit(False))

    def issue(cond, name, detail=F.lit("")):
        return F.when(cond, F.struct(F.lit(name).alias("issue"), detail.alias("detail")))

    found = F.array_compact(
        F.array(
            issue(F.col("null_ts") > 0, "no_ts", F.col("null_ts").cast("string")),
            issue(F.col("null_ticker") > 0, "no_ticker", F.col("null_ticker").cast("string")),
            issue(listed & F.col("year").isNull(), "bad_year", F.coalesce(F.col("year_segment"), F.lit(""))),
            issue(listed & (F.col("size_bytes") == 0), "empty_file"),
            issue(listed & (F.col("size_bytes") > 0) & F.col("has_rows").isNull(), "no_rows"),
        )
    )
    return j.select(F.col("path").alias("id"), F.explode(found).alias("i")).select("id", "i.issue", "i.detail")


def late_arrivals(raw: DataFrame, lag_hours: float = 48.0) -> DataFrame:
    """Source files that landed more than ``lag_hours`` after their last bar.

    Such files change days that may already be published, so the days they
    touch (first_date to last_date on the exchange clock) must be rebuilt.
    """
    rows = raw.where(F.col("ts").isNotNull())
    per = rows.groupBy("src_file").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_bar"), F.max("landed_at").alias("landed_at")
    )
    delay = (F.unix_micros("landed_at") - F.unix_micros("last_bar")) / F.lit(3_600_000_000.0)
    return per.where(delay > lag_hours).select(
        "src_file",
        path_ticker("src_file").alias("ticker"),
        exchange_date("first_ts").alias("first_date"),
        exchange_date("last_bar").alias("last_date"),
        delay.alias("delay_hours"),
    )


def compactable_rows(raw: DataFrame, *order: str) -> DataFrame:
    """Raw rows as compaction writes them: path ticker and year, no cleaning; bad-year files left out.  `order` names columns to keep for sorting."""
    return raw.select(
        path_ticker("src_file").alias("ticker"),
        "ts",
        "open",
        "high",
        "low",
        "close",
        "volume",
        path_year("src_file").alias("year"),
        *order,
    ).where(F.col("year").isNotNull())


def files_without_year(raw: DataFrame) -> DataFrame:
    """Source files left out of compaction because their path has no integer year."""
    return (
        raw.select("src_file")
        .where(path_year("src_file").isNull())
        .groupBy("src_file")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("src_file", file_name("src_file").alias("name"), "rows")
    )
