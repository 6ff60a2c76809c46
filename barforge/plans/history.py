"""One clean daily price history per ticker, and restated bars after new splits.

Queries take ``(spark, root)``; jobs also write.  The ``*_SQL`` constants give the same results in DuckDB.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.functions.columns import OHLCV_COLUMNS, nan_to_null, round_half_even
from barforge.operators import bars as bar_ops
from barforge.operators import splits as split_ops
from barforge.plans import adjust
from barforge.session import ensure_utc
from barforge.sinks import parquet as sink
from barforge.sources import minute as minute_src
from barforge.sources.tables import read_table

HISTORY_COLUMNS = ("ticker", "date", *OHLCV_COLUMNS, "source")


def bar_fault() -> Column:
    """Why a daily bar cannot be used, or NULL for a good one; ``session`` tells whether its date is one."""
    o, h, l, c, v = (F.col(x) for x in OHLCV_COLUMNS)
    missing = o.isNull() | h.isNull() | l.isNull() | c.isNull() | v.isNull()
    return (
        F.when(F.col("session").isNull(), "not a session")
        .when(missing, "missing value")
        .when(F.least(o, h, l, c) <= 0, "price not above zero")
        .when((l > F.least(o, c)) | (h < F.greatest(o, c)), "inconsistent prices")
        .when(v < 0, "negative volume")
    )


def with_fault(bars: DataFrame, sessions: DataFrame) -> DataFrame:
    """Daily bars with NaN as NULL and their ``fault``."""
    days = sessions.select(F.col("session_date").alias("date"), F.lit(True).alias("session"))
    values = bars.select("ticker", "date", *[nan_to_null(c).alias(c) for c in OHLCV_COLUMNS])
    return values.join(days, "date", "left").select("ticker", "date", *OHLCV_COLUMNS, bar_fault().alias("fault"))


def judged_vendor_days(daily_bars: DataFrame, sessions: DataFrame) -> DataFrame:
    """Distinct vendor bars with their ``fault``; rows that contradict each other are all at fault."""
    distinct = with_fault(daily_bars, sessions).distinct()
    variants = distinct.groupBy("ticker", "date").agg(F.count(F.lit(1)).alias("variants"))
    fault = F.coalesce("fault", F.when(F.col("variants") > 1, F.lit("contradicting rows")))
    return distinct.join(variants, ["ticker", "date"]).withColumn("fault", fault).drop("variants")


def merged_days(vendor: DataFrame, minute: DataFrame, factors: DataFrame) -> DataFrame:
    """Split-adjusted good vendor days, with good minute rollups for the days that lack one."""
    def good(bars: DataFrame, name: str) -> DataFrame:
        return bars.where("fault is null").select("ticker", "date", F.struct(*OHLCV_COLUMNS, F.lit(name).alias("source")).alias(name))

    days = good(vendor, "vendor").join(good(minute, "minute"), ["ticker", "date"], "full")
    chosen = days.select("ticker", "date", F.coalesce("vendor", "minute").alias("b")).select("ticker", "date", "b.*")
    return split_ops.adjust_prices(split_ops.attach_split_factor(chosen, factors)).select(*HISTORY_COLUMNS)


def history_parts(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The daily history, and the vendor bars with their faults."""
    sessions = read_table(spark, root, "trading_days")
    vendor = judged_vendor_days(read_table(spark, root, "daily_bars"), sessions)
    minute = with_fault(adjust.regular_session_ohlcv(spark, root), sessions)
    return merged_days(vendor, minute, split_ops.split_factors(adjust.clean_split_table(spark, root))), vendor


def daily_history(spark: SparkSession, root: str) -> DataFrame:
    """Clean, split-adjusted daily bars from the vendor, with bad or missing days filled from minute bars."""
    return history_parts(spark, root)[0]


def run_daily_history(spark: SparkSession, root: str, out_root: str, version: str) -> str:
    """Write the history as a new version, with the rejected vendor bars and their reasons beside it."""
    history, vendor = history_parts(spark, root)
    path = sink.version_path(out_root, version)
    vendor.where("fault is not null").write.mode("overwrite").parquet(os.path.join(path, "_rejected"))
    sink.write_partitioned(history.withColumn("year", F.year("date")), path, ("year",))
    sink.commit_version(spark, out_root, version, note="daily history")
    return path


# ---------------------------------------------------------------------------
# Restatement after new splits


def merged_split_rows(spark: SparkSession, root: str) -> DataFrame:
    """Clean split rows of the split table and the feed together."""
    return split_ops.expand_copies(adjust.merge_split_sources(spark, root))


def added_split_tickers(old: DataFrame, new: DataFrame) -> DataFrame:
    """Tickers with split rows in ``new`` that ``old`` lacks."""
    event = ["ticker", "date", "split_to", "split_from"]
    return new.select(*event).exceptAll(old.select(*event)).select("ticker").distinct()


def restated_days(unadjusted: DataFrame, old: DataFrame, new: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Days whose split factor differs between two split tables, with close and volume under each.

    A day's close is one bar's close and its volume a sum, so both follow from the unadjusted day.
    """
    days = unadjusted.select("ticker", "date", "close", "volume")
    before = split_ops.attach_split_factor(days, split_ops.split_factors(old)).withColumnRenamed("post_factor", "factor_before")
    both = split_ops.attach_split_factor(before, split_ops.split_factors(new)).withColumnRenamed("post_factor", "factor_after")
    changed = both.where(F.abs(F.col("factor_after") / F.col("factor_before") - F.lit(1.0)) > tolerance)
    sides = ("before", "after")
    return changed.select(
        "ticker", "date", "factor_before", "factor_after",
        *[round_half_even(F.col("close") * F.col(f"factor_{s}")).alias(f"close_{s}") for s in sides],
        *[(F.col("volume") / F.col(f"factor_{s}")).alias(f"volume_{s}") for s in sides],
    )


def restate_for_new_splits(spark: SparkSession, root: str) -> DataFrame:
    """Every day that splits of the feed change, when the split table lacks them."""
    old, new = adjust.clean_split_table(spark, root), merged_split_rows(spark, root)
    affected = adjust.scanned_bars(spark, root).join(added_split_tickers(old, new), "ticker", "left_semi")
    return restated_days(bar_ops.daily_ohlcv(bar_ops.dedup_by_exchange_day(affected)), old, new)


def run_restatement(spark: SparkSession, raw_bars: DataFrame, old: DataFrame, new: DataFrame, minute_root: str,
                    daily_root: str, version: str) -> None:
    """Write minute and daily bars under the ``new`` splits as ``version``; earlier versions stay.

    Bars of tickers without added splits are copied from the latest version as they are.  The splits
    and factors in force are saved with the minute bars.  Both versions are committed at the end.
    """
    ensure_utc(spark)
    tickers = added_split_tickers(old, new)
    raw = minute_src.scan_minute_bars(raw_bars).where("year is not null").join(tickers, "ticker", "left_semi")
    restated = adjust.adjust_minute_bars(bar_ops.dedup_by_exchange_day(raw), new)
    path = sink.version_path(minute_root, version)

    def kept(root: str, schema: str) -> DataFrame:
        return sink.read_snapshot(spark, root, schema=schema).join(tickers, "ticker", "left_anti")

    sink.write_partitioned(kept(minute_root, adjust.MINUTE_SNAPSHOT_SCHEMA).unionByName(restated), path)
    new.write.mode("overwrite").parquet(os.path.join(path, "_splits"))
    split_ops.split_factors(new).write.mode("overwrite").parquet(os.path.join(path, "_factors"))
    written = spark.read.schema(adjust.MINUTE_SNAPSHOT_SCHEMA).parquet(path).join(tickers, "ticker", "left_semi")
    days = bar_ops.daily_ohlcv(written.drop("year")).select(*adjust.DAILY_COLUMNS)
    sink.write_partitioned(kept(daily_root, adjust.DAILY_SNAPSHOT_SCHEMA).unionByName(days), sink.version_path(daily_root, version))
    for root in (minute_root, daily_root):
        sink.commit_version(spark, root, version, note="restated for new splits")


def split_announcements(spark: SparkSession, root: str) -> DataFrame:
    """Splits as they were known on each date, from company notices."""
    ensure_utc(spark)
    return split_ops.split_announcements(read_table(spark, root, "split_notices"))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results

DAILY_HISTORY_SQL = adjust.CLEAN_BARS_CTE + """
, v AS (
  SELECT DISTINCT ticker, date, CASE WHEN NOT isnan(open) THEN open END AS open, CASE WHEN NOT isnan(high) THEN high END AS high,
         CASE WHEN NOT isnan(low) THEN low END AS low, CASE WHEN NOT isnan(close) THEN close END AS close,
         CASE WHEN NOT isnan(volume) THEN volume END AS volume
  FROM daily_bars
),
m AS (
  SELECT ticker, d AS date, arg_min_null(open, ts) AS open, max(high) AS high, min(low) AS low,
         arg_max_null(close, ts) AS close, sum(volume) AS volume
  FROM bars WHERE t BETWEEN TIME '09:30:00' AND TIME '16:00:00' GROUP BY ticker, d
),
days AS (
  SELECT *, 'vendor' AS source FROM v QUALIFY count(*) OVER (PARTITION BY ticker, date) = 1
  UNION ALL SELECT *, 'minute' FROM m
),
good AS (
  SELECT * FROM days
  WHERE date IN (SELECT session_date FROM trading_days) AND open > 0 AND high > 0 AND low > 0 AND close > 0
    AND open BETWEEN low AND high AND close BETWEEN low AND high AND volume >= 0
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY source DESC) = 1
),
f AS (SELECT g.*, coalesce((SELECT product(s.split_step) FROM splits s WHERE s.ticker = g.ticker AND s.date > g.date), 1.0) AS f FROM good g)
SELECT ticker, date, round_even(open * f * 1e6, 0) / 1e6 AS open, round_even(high * f * 1e6, 0) / 1e6 AS high,
       round_even(low * f * 1e6, 0) / 1e6 AS low, round_even(close * f * 1e6, 0) / 1e6 AS close, volume / f AS volume, source
FROM f
"""

RESTATED_DAYS_SQL = adjust.CLEAN_BARS_CTE + """
, feed AS (""" + adjust.SPLIT_FEED_SELECT + """),
merged AS (
  SELECT ticker, date, split_to, split_from,
         greatest(count(*) FILTER (WHERE src = 't'), count(*) FILTER (WHERE src = 'f')) AS copies
  FROM (SELECT *, 't' AS src FROM splits UNION ALL SELECT *, 'f' AS src FROM feed)
  GROUP BY ticker, date, split_to, split_from
)
, days AS (
  SELECT ticker, d AS date, arg_max(close, ts) FILTER (WHERE close IS NOT NULL) AS close, coalesce(sum(volume), 0.0) AS volume
  FROM bars GROUP BY ticker, d
),
f AS (
  SELECT *, coalesce((SELECT product(s.split_step) FROM splits s WHERE s.ticker = d.ticker AND s.date > d.date), 1.0) AS fb,
         coalesce((SELECT product(pow(m.split_from / m.split_to, m.copies)) FROM merged m WHERE m.ticker = d.ticker AND m.date > d.date), 1.0) AS fa
  FROM days d
)
SELECT ticker, date, fb AS factor_before, fa AS factor_after, round_even(close * fb * 1e6, 0) / 1e6 AS close_before,
       round_even(close * fa * 1e6, 0) / 1e6 AS close_after, volume / fb AS volume_before, volume / fa AS volume_after
FROM f WHERE abs(fa / fb - 1) > 1e-9
"""

SPLIT_ANNOUNCEMENTS_SQL = """
WITH n AS (
  SELECT *, timezone('America/New_York', announced_at) AS local FROM split_notices
),
k AS (
  SELECT *, CAST(local AS DATE) + CASE WHEN CAST(local AS TIME) < TIME '10:00:00' THEN 0 ELSE 1 END AS known_from FROM n
),
l AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY split_id, known_from ORDER BY announced_at DESC, notice_id DESC) = 1),
h AS (SELECT *, lead(known_from) OVER (PARTITION BY split_id ORDER BY known_from) AS known_to FROM l)
SELECT split_id, ticker, execution_date AS date, split_to, split_from, known_from, known_to,
       CAST(execution_date - known_from AS INTEGER) AS lead_days
FROM h
WHERE lower(trim(coalesce(status, ''))) <> 'cancelled' AND execution_date IS NOT NULL
  AND split_to > 0 AND split_from > 0 AND NOT isnan(split_to) AND NOT isnan(split_from)
"""
