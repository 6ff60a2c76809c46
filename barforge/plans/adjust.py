"""Split adjustment and daily rollup: the core minute-bar pipeline.

Queries take ``(spark, root)`` where ``root`` is a data folder holding the
stored tables, and return a DataFrame.  Jobs (``run_*``) also write their
output.  The ``*_SQL`` constants state the same results in DuckDB SQL over
views named after the tables; tests compare the two.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.functions.columns import exchange_date
from barforge.operators import bars as bar_ops
from barforge.operators import splits as split_ops
from barforge.session import EXCHANGE_TZ, ensure_utc
from barforge.sinks import parquet as sink
from barforge.sources import minute as minute_src
from barforge.sources.clean_bars import save_clean_bars, stored_clean_bars
from barforge.sources.tables import read_table, table_exists

ADJUSTED_COLUMNS = ("ticker", "ts", "open", "high", "low", "close", "volume", "year")
DAILY_COLUMNS = ("ticker", "date", "open", "high", "low", "close", "volume", "year")
# Declared so that partition values such as ticker=0700 stay strings.
MINUTE_SNAPSHOT_SCHEMA = (
    "ts timestamp, open double, high double, low double, close double, volume double, ticker string, year int"
)
DAILY_SNAPSHOT_SCHEMA = (
    "date date, open double, high double, low double, close double, volume double, ticker string, year int"
)

# ---------------------------------------------------------------------------
# Building blocks shared by the queries


def scanned_bars(spark: SparkSession, root: str) -> DataFrame:
    """Canonical minute bars of a data folder (null timestamps dropped, repeats kept)."""
    ensure_utc(spark)
    return minute_src.scan_minute_bars(read_table(spark, root, "minute_bars"))


def clean_bars(spark: SparkSession, root: str, keep_seq: bool = False) -> DataFrame:
    """Deduplicated canonical bars with their exchange date: first row per (ticker, ts) in file order.

    They come from the stored table of clean bars if the folder has a current one (see
    :func:`run_clean_bars`), partitioned by (ticker, date).  Otherwise the raw bars are cleaned
    here and come out partitioned by (ticker, date, minute bucket), so daily
    rollups shuffle only partial rows; see
    :func:`barforge.operators.bars.dedup_by_exchange_day`.
    """
    ensure_utc(spark)
    stored = None if keep_seq else stored_clean_bars(spark, root)
    return bar_ops.dedup_by_exchange_day(scanned_bars(spark, root), keep_seq=keep_seq) if stored is None else stored


def clean_split_table(spark: SparkSession, root: str, from_feed_if_missing: bool = False) -> DataFrame:
    """Clean split events of the split table.

    A missing split table is an error, unless ``from_feed_if_missing``: then
    the events come from the saved feed pages instead.
    """
    if table_exists(spark, root, "split_events") or not from_feed_if_missing:
        return split_ops.clean_splits(read_table(spark, root, "split_events"))
    return split_ops.clean_split_rows(split_ops.flatten_split_pages(read_table(spark, root, "split_pages")))


def adjust_minute_bars(bars: DataFrame, clean: DataFrame, tz: str = EXCHANGE_TZ, keep_date: bool = False) -> DataFrame:
    """Deduplicated bars + clean splits -> split-adjusted bars (ticker, ts, OHLCV, year[, date]).

    An exchange ``date`` already on the bars is used as it is (and kept with
    ``keep_date``), so the rollups group on the very column the bars were
    partitioned by.
    """
    dated = bars if "date" in bars.columns else bars.withColumn("date", exchange_date("ts", tz))
    with_factor = split_ops.attach_split_factor(dated, split_ops.split_factors(clean))
    adjusted = split_ops.adjust_prices(with_factor)
    return adjusted.select(
        "ticker", "ts", "open", "high", "low", "close", "volume", F.year("date").alias("year"),
        *(["date"] if keep_date else []),
    )


# ---------------------------------------------------------------------------
# Queries


def scan_minute_bars(spark: SparkSession, root: str) -> DataFrame:
    """Raw minute bars in the canonical schema, with path ticker and year and file-order columns."""
    return scanned_bars(spark, root)


def dedup_bars(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker, bars kept by first-in-file-order deduplication and rows removed."""
    return bar_ops.dedup_counts(scanned_bars(spark, root))


def exchange_date_bars(spark: SparkSession, root: str) -> DataFrame:
    """Clean bars with their New York date, year and minute of day."""
    return bar_ops.exchange_date_columns(clean_bars(spark, root))


def regular_hours_bars(spark: SparkSession, root: str) -> DataFrame:
    """Clean bars inside 09:30-16:00 New York time, both ends included."""
    return bar_ops.regular_hours(clean_bars(spark, root)).select(*ADJUSTED_COLUMNS)


def filter_years(spark: SparkSession, root: str, years=(2024,)) -> DataFrame:
    """Canonical bars whose source path year is in ``years``."""
    return minute_src.filter_years(scanned_bars(spark, root), years)


def clean_splits(spark: SparkSession, root: str) -> DataFrame:
    """Split events normalized to ticker, date, split_to, split_from and split_step."""
    return clean_split_table(spark, root)


def split_factors(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative back-adjustment factor per ticker and split date."""
    return split_ops.split_factors(clean_split_table(spark, root))


def ingest_split_feed(spark: SparkSession, root: str) -> DataFrame:
    """Split events flattened from saved feed pages and cleaned."""
    pages = read_table(spark, root, "split_pages")
    return split_ops.clean_split_rows(split_ops.flatten_split_pages(pages))


def merge_split_sources(spark: SparkSession, root: str) -> DataFrame:
    """Distinct split events of the split table and the feed pages, with where each was found."""
    feed = split_ops.clean_split_rows(split_ops.flatten_split_pages(read_table(spark, root, "split_pages")))
    return split_ops.merge_split_sources(clean_split_table(spark, root), feed)


def attach_split_factor(spark: SparkSession, root: str) -> DataFrame:
    """Each clean bar with the factor of its ticker's first split after the bar's New York date."""
    dated = clean_bars(spark, root)
    factors = split_ops.split_factors(clean_split_table(spark, root))
    return split_ops.attach_split_factor(dated, factors).select("ticker", "ts", "date", "post_factor")


def adjusted_minute_bars(spark: SparkSession, root: str) -> DataFrame:
    """Clean, deduplicated minute bars back-adjusted for every later split."""
    return adjust_minute_bars(clean_bars(spark, root), clean_split_table(spark, root))


def adjusted_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Split-adjusted minute bars rolled up to one bar per ticker and New York date."""
    adjusted = adjust_minute_bars(clean_bars(spark, root), clean_split_table(spark, root), keep_date=True)
    return bar_ops.daily_ohlcv(adjusted).select(*DAILY_COLUMNS)


def daily_ohlcv_unadjusted(spark: SparkSession, root: str) -> DataFrame:
    """Clean unadjusted minute bars rolled up to full-day bars."""
    return bar_ops.daily_ohlcv(clean_bars(spark, root)).select(*DAILY_COLUMNS)


def regular_session_ohlcv(spark: SparkSession, root: str) -> DataFrame:
    """Unadjusted regular-hours daily bars with minute counts."""
    return bar_ops.regular_session_ohlcv(clean_bars(spark, root))


def adjusted_session_bars(spark: SparkSession, root: str) -> DataFrame:
    """Split-adjusted regular-hours (09:30-16:00) daily bars with minute counts, on the same terms as
    :func:`regular_session_ohlcv`; the session close that intraday signals are measured against."""
    adjusted = adjust_minute_bars(clean_bars(spark, root), clean_split_table(spark, root), keep_date=True)
    return bar_ops.regular_session_ohlcv(adjusted)


def adjustment_state_check(spark: SparkSession, root: str) -> DataFrame:
    """Per split, whether the stored bars around it already look split-adjusted."""
    clean = clean_split_table(spark, root)
    near = split_ops.bars_near_splits(scanned_bars(spark, root), clean)
    return split_ops.adjustment_state(bar_ops.dedup_by_exchange_day(near), clean)


# ---------------------------------------------------------------------------
# Jobs


class AlreadyAdjustedError(RuntimeError):
    """The input bars look split-adjusted already; adjusting again would corrupt them."""


class FileErrors(RuntimeError):
    """Some source files could not be processed."""


def file_status(scanned: DataFrame) -> DataFrame:
    """Per source file: rows read with a timestamp, and OK or ERROR (no integer path year)."""
    return scanned.groupBy(F.col("seq_file").alias("path")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.when(F.max(F.col("year").isNull().cast("int")) == 1, "ERROR").otherwise("OK").alias("status"),
    )


def run_adjusted_minute_bars(
    spark: SparkSession,
    raw_bars: DataFrame,
    raw_splits: DataFrame,
    out_root: str,
    version: str | None = None,
    override_guard: bool = False,
    ledger_path: str | None = None,
    fail_on_errors: bool = True,
    years=None,
) -> dict:
    """Adjust raw minute bars and write them as snapshot ``version``.

    With ``years``, only those output years are written.  Source files are
    filed by their path year, which may be the UTC year, while output years
    are New York years, so a late evening on 31 December sits in the next
    source year.  The neighbouring source years are therefore read as well,
    and an output year is always rebuilt from every bar that belongs to it;
    a run over one year never replaces another year's partition with a few
    stray bars.  Only files of the requested source years count as processed.

    1. Check every source file; raise when one failed and ``fail_on_errors``,
       before anything is written.
    2. Refuse to run when the bars around most conclusive splits already look
       adjusted (unless ``override_guard``).
    3. Write the adjusted bars partitioned by ticker and year, replacing only
       the partitions rewritten, with the cleaned splits and the factors used.
    4. Append the processed source files to the ledger.
    5. Commit the version once it holds every source year.  A version that runs
       over single years have only begun to fill stays uncommitted, so no
       reader takes it for a full one.
    """
    ensure_utc(spark)
    version = version or _dt.date.today().isoformat()
    scanned = minute_src.scan_minute_bars(raw_bars)
    processed = scanned
    if years is not None:
        wanted = sorted({int(y) for y in years})
        around = sorted({y + d for y in wanted for d in (-1, 0, 1)})
        scanned = scanned.where(F.col("year").isin(around))
        processed = scanned.where(F.col("year").isin(wanted))
    status = file_status(processed)
    errors = status.where(F.col("status") == "ERROR").count()
    if errors and fail_on_errors:
        raise FileErrors(f"{errors} source files failed")
    clean = split_ops.clean_splits(raw_splits)
    bars = bar_ops.dedup_by_exchange_day(scanned.where(F.col("year").isNotNull()))
    verdict = split_ops.adjustment_verdict(split_ops.adjustment_state(bars, clean)).first()
    if verdict["abort"] and not override_guard:
        raise AlreadyAdjustedError(
            f"{verdict['adjusted']} splits look adjusted against {verdict['unadjusted']} unadjusted"
        )
    factors = split_ops.split_factors(clean)
    adjusted = adjust_minute_bars(bars, clean)
    if years is not None:
        adjusted = adjusted.where(F.col("year").isin(wanted))
    path = sink.version_path(out_root, version)
    sink.write_partitioned(adjusted, path)
    clean.write.mode("overwrite").parquet(os.path.join(path, "_splits"))
    factors.write.mode("overwrite").parquet(os.path.join(path, "_factors"))
    if ledger_path:
        append_ledger(status.where(F.col("status") == "OK").select("path"), ledger_path)
    if years is None or missing_years(raw_bars, path, wanted).isEmpty():
        sink.commit_version(spark, out_root, version, note="adjusted minute bars")
    return {"version": version, "path": path, "status": status, "errors": errors}


def missing_years(raw_bars: DataFrame, path: str, written: list[int]) -> DataFrame:
    """Source years that neither this run nor an earlier one of the same version has written."""
    spark = raw_bars.sparkSession
    source = minute_src.scan_minute_bars(raw_bars).select("year").where("year is not null").distinct()
    stored = spark.read.schema("ts timestamp, ticker string, year int").parquet(path).select("year").distinct()
    return source.where(~F.col("year").isin(written)).join(stored, "year", "left_anti")


def append_ledger(paths: DataFrame, ledger_path: str) -> None:
    """Append processed paths (with the time) to a Parquet ledger."""
    paths.select("path", F.current_timestamp().alias("processed_at")).write.mode("append").parquet(ledger_path)


def run_clean_bars(spark: SparkSession, root: str, store: str | None = None, buckets: int | None = None) -> str:
    """Clean all raw minute bars once and store them for the other jobs, by default in the folder ``clean_bars`` of ``root``."""
    return save_clean_bars(bar_ops.dedup_by_exchange_day(scanned_bars(spark, root)), root, store, buckets)


def daily_from_stored_bars(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Split-adjusted daily bars from clean bars stored elsewhere than in ``root``."""
    ensure_utc(spark)
    bars = stored_clean_bars(spark, root, store)
    if bars is None:
        raise FileNotFoundError(f"{store} has no clean bars that fit {root}")
    return bar_ops.daily_ohlcv(adjust_minute_bars(bars, clean_split_table(spark, root), keep_date=True)).select(*DAILY_COLUMNS)


def run_adjusted_daily_bars(
    spark: SparkSession,
    minute_root: str,
    out_root: str,
    version: str | None = None,
    minute_version: str | None = None,
) -> dict:
    """Roll the latest committed adjusted-minute snapshot up to daily bars and commit it as ``version``."""
    ensure_utc(spark)
    version = version or _dt.date.today().isoformat()
    minutes = sink.read_snapshot(spark, minute_root, minute_version, schema=MINUTE_SNAPSHOT_SCHEMA)
    daily = bar_ops.daily_ohlcv(minutes.drop("year")).select(*DAILY_COLUMNS)
    path = sink.write_snapshot(daily, out_root, version, note="adjusted daily bars")
    return {"version": version, "path": path}


# ---------------------------------------------------------------------------
# DuckDB statements of the same results

CLEAN_BARS_CTE = """
WITH scan AS (
  SELECT NULLIF(regexp_extract(src_file, '(^|/)ticker=([^/]*)/', 2), '') AS ticker,
         ts,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
         TRY_CAST(NULLIF(regexp_extract(src_file, '(^|/)year=([0-9]+)/', 2), '') AS INTEGER) AS year,
         src_file AS seq_file, src_row AS seq_row
  FROM minute_bars WHERE ts IS NOT NULL
),
bars AS (
  SELECT * EXCLUDE (rn), CAST(timezone('America/New_York', ts) AS DATE) AS d,
         CAST(timezone('America/New_York', ts) AS TIME) AS t
  FROM (SELECT *, row_number() OVER (PARTITION BY ticker, ts ORDER BY seq_file, seq_row) AS rn FROM scan)
  WHERE rn = 1
),
splits AS (
  SELECT ticker, d AS date, split_to, split_from, 1.0 / (split_to / split_from) AS split_step
  FROM (SELECT ticker,
               TRY_CAST(NULLIF(regexp_extract(trim(execution_date),
                   '^([0-9]{4}-[0-9]{2}-[0-9]{2})(T00:00:00)?$', 1), '') AS DATE) AS d,
               split_to, split_from
        FROM split_events)
  WHERE ticker IS NOT NULL AND d IS NOT NULL AND split_to > 0 AND split_from > 0
),
adjusted AS (
  SELECT ticker, ts, d, t,
         round_even(open * f * 1e6, 0) / 1e6 AS open,
         round_even(high * f * 1e6, 0) / 1e6 AS high,
         round_even(low * f * 1e6, 0) / 1e6 AS low,
         round_even(close * f * 1e6, 0) / 1e6 AS close,
         volume / f AS volume,
         CAST(year(d) AS INTEGER) AS year
  FROM (SELECT b.*, COALESCE((SELECT product(s.split_step) FROM splits s
                              WHERE s.ticker = b.ticker AND s.date > b.d), 1.0) AS f
        FROM bars b)
)
"""

ADJUSTED_MINUTE_BARS_SQL = CLEAN_BARS_CTE + """
SELECT ticker, ts, open, high, low, close, volume, year FROM adjusted
"""

DAILY_FROM_ADJUSTED_SQL = CLEAN_BARS_CTE + """
SELECT ticker, d AS date,
       arg_min(open, ts) FILTER (WHERE open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low,
       arg_max(close, ts) FILTER (WHERE close IS NOT NULL) AS close,
       COALESCE(sum(volume), 0.0) AS volume,
       CAST(year(d) AS INTEGER) AS year
FROM adjusted GROUP BY ticker, d
"""

DAILY_UNADJUSTED_SQL = CLEAN_BARS_CTE + """
SELECT ticker, d AS date,
       arg_min(open, ts) FILTER (WHERE open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low,
       arg_max(close, ts) FILTER (WHERE close IS NOT NULL) AS close,
       COALESCE(sum(volume), 0.0) AS volume,
       CAST(year(d) AS INTEGER) AS year
FROM bars GROUP BY ticker, d
"""

REGULAR_SESSION_SQL = CLEAN_BARS_CTE + """
SELECT ticker, d AS date,
       arg_min_null(open, ts) AS open, max(high) AS high, min(low) AS low,
       arg_max_null(close, ts) AS close, sum(volume) AS volume, count(*) AS minute_count
FROM bars WHERE t BETWEEN TIME '09:30:00' AND TIME '16:00:00'
GROUP BY ticker, d
"""

ADJUSTED_SESSION_SQL = CLEAN_BARS_CTE + """
SELECT ticker, d AS date,
       arg_min_null(open, ts) AS open, max(high) AS high, min(low) AS low,
       arg_max_null(close, ts) AS close, sum(volume) AS volume, count(*) AS minute_count
FROM adjusted WHERE t BETWEEN TIME '09:30:00' AND TIME '16:00:00'
GROUP BY ticker, d
"""

SCANNED_BARS_SQL = CLEAN_BARS_CTE + """
SELECT ticker, ts, open, high, low, close, volume, year, seq_file, seq_row FROM scan
"""

DEDUP_COUNTS_SQL = CLEAN_BARS_CTE + """
SELECT s.ticker, k.kept, s.n - k.kept AS removed
FROM (SELECT ticker, count(*) AS n FROM scan GROUP BY ticker) s
JOIN (SELECT ticker, count(*) AS kept FROM bars GROUP BY ticker) k USING (ticker)
"""

EXCHANGE_DATE_SQL = CLEAN_BARS_CTE + """
SELECT ticker, ts, d AS date, CAST(year(d) AS INTEGER) AS year,
       CAST(hour(t) * 60 + minute(t) AS INTEGER) AS minute_of_day
FROM bars
"""

REGULAR_HOURS_SQL = CLEAN_BARS_CTE + """
SELECT ticker, ts, open, high, low, close, volume, year FROM bars
WHERE t BETWEEN TIME '09:30:00' AND TIME '16:00:00'
"""

FILTER_YEARS_SQL = CLEAN_BARS_CTE + """
SELECT ticker, ts, open, high, low, close, volume, year, seq_file, seq_row FROM scan WHERE year IN (2024)
"""

CLEAN_SPLITS_SQL = CLEAN_BARS_CTE + """
SELECT ticker, date, split_to, split_from, split_step FROM splits
"""

SPLIT_FACTORS_SQL = CLEAN_BARS_CTE + """
SELECT ticker, date AS change_dt,
       (SELECT product(s2.split_step) FROM splits s2 WHERE s2.ticker = d.ticker AND s2.date >= d.date) AS post_factor,
       (SELECT max(s3.date) FROM splits s3 WHERE s3.ticker = d.ticker AND s3.date < d.date) AS valid_from
FROM (SELECT DISTINCT ticker, date FROM splits) d
"""

ATTACH_SPLIT_FACTOR_SQL = CLEAN_BARS_CTE + """
SELECT b.ticker, b.ts, b.d AS date,
       COALESCE((SELECT product(s.split_step) FROM splits s WHERE s.ticker = b.ticker AND s.date > b.d), 1.0)
         AS post_factor
FROM bars b
"""

SPLIT_FEED_SELECT = """
SELECT ticker, date, split_to, split_from, 1.0 / (split_to / split_from) AS split_step
FROM (SELECT ticker,
             TRY_CAST(NULLIF(regexp_extract(trim(execution_date),
                 '^([0-9]{4}-[0-9]{2}-[0-9]{2})(T00:00:00)?$', 1), '') AS DATE) AS date,
             split_to, split_from
      FROM (SELECT unnest(results, recursive := true) FROM split_pages))
WHERE ticker IS NOT NULL AND date IS NOT NULL AND split_to > 0 AND split_from > 0
"""

SPLIT_FEED_SQL = SPLIT_FEED_SELECT

MERGED_SPLITS_SQL = CLEAN_BARS_CTE + """
, feed AS (""" + SPLIT_FEED_SELECT + """)
SELECT ticker, date, split_to, split_from,
       bool_or(src = 't') AS in_table, bool_or(src = 'f') AS in_feed,
       CAST(greatest(count(*) FILTER (WHERE src = 't'), count(*) FILTER (WHERE src = 'f')) AS BIGINT) AS copies
FROM (SELECT ticker, date, split_to, split_from, 't' AS src FROM splits
      UNION ALL SELECT ticker, date, split_to, split_from, 'f' AS src FROM feed)
GROUP BY ticker, date, split_to, split_from
"""

ADJUSTMENT_STATE_SQL = CLEAN_BARS_CTE + """
, r AS (
  SELECT ticker, date, product(split_to / split_from) AS ratio
  FROM splits WHERE split_to / split_from <> 1 GROUP BY ticker, date
  HAVING product(split_to / split_from) <> 1
),
sides AS (
  SELECT r.ticker, r.date, r.ratio,
         avg(b.close) FILTER (WHERE b.d < r.date) AS before,
         avg(b.close) FILTER (WHERE b.d > r.date) AS after
  FROM r LEFT JOIN bars b
    ON b.ticker = r.ticker AND b.d BETWEEN r.date - INTERVAL 5 DAY AND r.date + INTERVAL 5 DAY AND b.d <> r.date
  GROUP BY r.ticker, r.date, r.ratio
),
obs AS (SELECT *, CASE WHEN after > 0 THEN before / after END AS observed FROM sides)
SELECT ticker, date, ratio, observed,
       CASE WHEN before IS NULL OR after IS NULL OR observed IS NULL THEN 'insufficient_data'
            WHEN abs(observed / ratio - 1) <= 0.1 THEN 'unadjusted'
            WHEN abs(observed - 1) <= 0.1 THEN 'adjusted'
            ELSE 'inconclusive' END AS status
FROM obs
"""
