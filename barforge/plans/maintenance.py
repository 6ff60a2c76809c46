"""Raw file-tree maintenance: inventory, compaction, ledger, conformance and arrivals.

Queries take ``(spark, root)``; ``run_compaction`` writes the compacted tree.
The ``*_SQL`` constants give the same results in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.operators import files as file_ops
from barforge.session import ensure_utc
from barforge.sinks import parquet as sink
from barforge.sources.tables import path_exists, read_table, table_exists


def _listing(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, "file_listing")


def _ledger(spark: SparkSession, root: str) -> DataFrame | None:
    return read_table(spark, root, "file_ledger") if table_exists(spark, root, "file_ledger") else None


def _raw(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, "minute_bars")


def partition_inventory(spark: SparkSession, root: str) -> DataFrame:
    """(ticker, year) partitions of the raw tree with their data files, bytes and an empty flag."""
    return file_ops.partition_inventory(_listing(spark, root))


def latest_file_per_ticker(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's last raw data file by path name."""
    return file_ops.latest_file_per_ticker(_listing(spark, root))


def compaction_summary(spark: SparkSession, root: str) -> DataFrame:
    """Raw files, partitions and the file reduction compaction achieves."""
    return file_ops.compaction_summary(_listing(spark, root))


def file_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Ticker folders, empty folders, files per folder and total size of the raw tree."""
    return file_ops.file_completeness(_listing(spark, root))


def unprocessed_files(spark: SparkSession, root: str, overwrite: bool = False) -> DataFrame:
    """Raw data files a restart still has to process."""
    return file_ops.unprocessed_files(_listing(spark, root), _ledger(spark, root), overwrite)


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per raw data file: processed earlier (SKIP), broken (ERROR) or OK, with its rows."""
    return file_ops.run_summary(_listing(spark, root), _ledger(spark, root), _raw(spark, root))


def schema_conformance(spark: SparkSession, root: str) -> DataFrame:
    """Raw files and rows that break the expected schema, one row per issue."""
    return file_ops.schema_conformance(_raw(spark, root), _listing(spark, root))


def late_arrivals(spark: SparkSession, root: str, lag_hours: float = 48.0) -> DataFrame:
    """Raw files that landed long after their last bar."""
    return file_ops.late_arrivals(_raw(spark, root), lag_hours)


def compact_minute_files(spark: SparkSession, root: str) -> DataFrame:
    """The rows compaction writes: every raw row with path ticker and year, uncleaned."""
    return file_ops.compactable_rows(_raw(spark, root))


def _nested(a: str, b: str) -> bool:
    a, b = a.rstrip("/") + "/", b.rstrip("/") + "/"
    return a.startswith(b) or b.startswith(a)


def run_compaction(spark: SparkSession, raw: DataFrame, out_root: str, overwrite: bool = False,
                   source_root: str | None = None) -> dict:
    """Rewrite raw minute rows as one zstd Parquet file per (ticker, year) partition.

    Partitions already present under ``out_root`` are skipped unless
    ``overwrite``.  Each partition holds one ticker's year, is written by one
    task and keeps the order of its source files, so that removing copies of a
    bar gives the same result from the compacted file as from the raw ones.
    Only the partitions written are replaced.  Afterwards every written
    partition is read back and checked against its input row count.  The
    output never goes into the tree being read: an ``out_root`` inside
    ``source_root`` (or the other way round) is refused.
    """
    if source_root and _nested(out_root, source_root):
        raise ValueError(f"compaction output {out_root} overlaps the source tree {source_root}")
    ensure_utc(spark)
    rows = file_ops.compactable_rows(raw, "src_file", "src_row")
    done = None
    if not overwrite and path_exists(spark, out_root):
        done = spark.read.schema("ticker string, year int").parquet(out_root).select("ticker", "year").distinct()
        rows = rows.join(done, ["ticker", "year"], "left_anti")
    expected = rows.groupBy("ticker", "year").agg(F.count(F.lit(1)).alias("rows"))
    # one task for each partition, so one file; in source order, which decides between copies of a bar
    ordered = rows.repartition("ticker", "year").sortWithinPartitions("ticker", "year", "src_file", "src_row")
    ordered = ordered.drop("src_file", "src_row")
    sink.write_partitioned(ordered, out_root, ("ticker", "year"), mode="overwrite", compression="zstd", rebalance=False)
    written = (
        spark.read.schema("ts timestamp, ticker string, year int")
        .parquet(out_root)
        .groupBy("ticker", "year")
        .agg(F.count(F.lit(1)).alias("written"))
    )
    check = expected.join(written, ["ticker", "year"], "left")
    bad = check.where(F.coalesce(F.col("written"), F.lit(0)) != F.col("rows"))
    files_read = raw.select("src_file").distinct().count()
    partitions = expected.count()
    failures = bad.count()
    if failures:
        raise RuntimeError(f"{failures} compacted partitions do not hold their input rows")
    return {
        "files_read": files_read,
        "partitions_written": partitions,
        "reduction": files_read / max(partitions, 1),
        "skipped_without_year": file_ops.files_without_year(raw),
    }


# ---------------------------------------------------------------------------
# DuckDB statements of the same results

LISTING_CTE = """
WITH p AS (
  SELECT path, size_bytes, modified_at,
         NULLIF(regexp_extract(path, '(^|/)ticker=([^/]*)/', 2), '') AS ticker,
         NULLIF(regexp_extract(path, '(^|/)year=([^/]*)/', 2), '') AS year_segment,
         CASE WHEN regexp_full_match(NULLIF(regexp_extract(path, '(^|/)year=([^/]*)/', 2), ''), '[0-9]+')
              THEN TRY_CAST(regexp_extract(path, '(^|/)year=([^/]*)/', 2) AS INTEGER) END AS year,
         regexp_matches(path, '(^|/)ticker=[^/]+/year=[^/]+/[^/]+$')
           AND regexp_extract(path, '([^/]*)$', 1) LIKE '%.parquet'
           AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '.')
           AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '_') AS is_data
  FROM file_listing
),
inv AS (
  SELECT ticker, year, count(*) FILTER (WHERE is_data AND size_bytes > 0) AS files,
         CAST(coalesce(sum(size_bytes) FILTER (WHERE is_data AND size_bytes > 0), 0) AS BIGINT) AS bytes
  FROM p WHERE ticker IS NOT NULL AND year IS NOT NULL GROUP BY ticker, year
)
"""

PARTITION_INVENTORY_SQL = LISTING_CTE + """
SELECT ticker, year, files, bytes, files = 0 AS empty FROM inv
"""

COMPACTION_SUMMARY_SQL = LISTING_CTE + """
SELECT CAST(coalesce(sum(files), 0) AS BIGINT) AS files, count(*) FILTER (WHERE files > 0) AS partitions,
       coalesce(sum(files), 0) * 1.0 / greatest(count(*) FILTER (WHERE files > 0), 1) AS reduction
FROM inv
"""

LATEST_FILE_PER_TICKER_SQL = LISTING_CTE + """
SELECT ticker, max(path) AS path, arg_max(year, path) AS year, arg_max(size_bytes, path) AS size_bytes
FROM p WHERE is_data AND size_bytes > 0 AND year IS NOT NULL GROUP BY ticker
"""

FILE_COMPLETENESS_SQL = LISTING_CTE + """
, per AS (
  SELECT ticker, count(*) FILTER (WHERE is_data AND size_bytes > 0) AS n,
         coalesce(sum(size_bytes) FILTER (WHERE is_data AND size_bytes > 0), 0) AS b
  FROM p WHERE ticker IS NOT NULL AND starts_with(path, 'ticker=') GROUP BY ticker
)
SELECT count(*) AS ticker_folders, count(*) FILTER (WHERE n = 0) AS empty_folders,
       avg(n) FILTER (WHERE n > 0) AS avg_files, coalesce(sum(b), 0) / 1048576.0 AS total_mib
FROM per
"""

UNPROCESSED_FILES_SQL = LISTING_CTE + """
SELECT path, ticker, year FROM p
WHERE is_data AND size_bytes > 0 AND year IS NOT NULL AND path NOT IN (SELECT path FROM file_ledger)
"""

RUN_SUMMARY_SQL = LISTING_CTE + """
, per AS (SELECT src_file, count(*) AS all_rows, count(ts) AS ts_rows FROM minute_bars GROUP BY src_file),
s AS (
  SELECT p.path,
         CASE WHEN p.path IN (SELECT path FROM file_ledger) THEN 'SKIP'
              WHEN p.size_bytes = 0 OR p.year IS NULL OR per.all_rows IS NULL THEN 'ERROR'
              ELSE 'OK' END AS status,
         per.ts_rows
  FROM p LEFT JOIN per ON per.src_file = p.path
  WHERE regexp_extract(p.path, '([^/]*)$', 1) LIKE '%.parquet'
    AND NOT starts_with(regexp_extract(p.path, '([^/]*)$', 1), '.')
    AND NOT starts_with(regexp_extract(p.path, '([^/]*)$', 1), '_')
)
SELECT path, status, CAST(CASE WHEN status = 'OK' THEN coalesce(ts_rows, 0) ELSE 0 END AS BIGINT) AS rows FROM s
"""

SCHEMA_CONFORMANCE_SQL = LISTING_CTE + """
, per AS (
  SELECT src_file, count(*) FILTER (WHERE ts IS NULL) AS null_ts, count(*) FILTER (WHERE ticker IS NULL) AS null_ticker
  FROM minute_bars GROUP BY src_file
)
SELECT src_file AS id, 'no_ts' AS issue, CAST(null_ts AS VARCHAR) AS detail FROM per WHERE null_ts > 0
UNION ALL
SELECT src_file, 'no_ticker', CAST(null_ticker AS VARCHAR) FROM per WHERE null_ticker > 0
UNION ALL
SELECT path, 'bad_year', coalesce(year_segment, '') FROM p WHERE is_data AND year IS NULL
UNION ALL
SELECT path, 'empty_file', '' FROM p WHERE is_data AND size_bytes = 0
UNION ALL
SELECT path, 'no_rows', '' FROM p
WHERE is_data AND size_bytes > 0 AND path NOT IN (SELECT DISTINCT src_file FROM minute_bars)
"""

LATE_ARRIVALS_SQL = """
WITH per AS (
  SELECT src_file, min(ts) AS first_ts, max(ts) AS last_bar, max(landed_at) AS landed_at
  FROM minute_bars WHERE ts IS NOT NULL GROUP BY src_file
)
SELECT src_file, NULLIF(regexp_extract(src_file, '(^|/)ticker=([^/]*)/', 2), '') AS ticker,
       CAST(timezone('America/New_York', first_ts) AS DATE) AS first_date,
       CAST(timezone('America/New_York', last_bar) AS DATE) AS last_date,
       (epoch_us(landed_at) - epoch_us(last_bar)) / 3600000000.0 AS delay_hours
FROM per WHERE landed_at > last_bar + INTERVAL 2 DAY
"""

COMPACT_MINUTE_FILES_SQL = """
SELECT NULLIF(regexp_extract(src_file, '(^|/)ticker=([^/]*)/', 2), '') AS ticker, ts, open, high, low, close, volume,
       TRY_CAST(NULLIF(regexp_extract(src_file, '(^|/)year=([0-9]+)/', 2), '') AS INTEGER) AS year
FROM minute_bars
WHERE NULLIF(regexp_extract(src_file, '(^|/)year=([0-9]+)/', 2), '') IS NOT NULL
"""


def run_compaction_in_batches(spark: SparkSession, raw_root: str, out_root: str, tickers_per_batch: int = 500,
                              overwrite: bool = False) -> dict:
    """Compact a raw tree a batch of ticker folders at a time.

    Only the top level of the tree is listed up front; each batch lists and
    reads its own folders (see :func:`barforge.sources.tree.read_minute_tree`),
    so the driver never holds the listing of the whole tree.  Partitions
    already compacted are skipped unless ``overwrite``, so an interrupted run
    resumes where it stopped.
    """
    from barforge.sources.tree import list_ticker_folders, read_minute_tree

    folders = list_ticker_folders(spark, raw_root)
    totals = {"batches": 0, "empty_batches": 0, "files_read": 0, "partitions_written": 0}
    for i in range(0, len(folders), int(tickers_per_batch)):
        totals["batches"] += 1
        try:
            raw = read_minute_tree(spark, folders[i:i + int(tickers_per_batch)])
        except FileNotFoundError:
            # ticker folders without a readable data file: nothing to compact in this batch
            totals["empty_batches"] += 1
            continue
        res = run_compaction(spark, raw, out_root, overwrite=overwrite, source_root=raw_root)
        totals["files_read"] += res["files_read"]
        totals["partitions_written"] += res["partitions_written"]
    totals["reduction"] = totals["files_read"] / max(totals["partitions_written"], 1)
    return totals
