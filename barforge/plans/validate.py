"""Data-quality queries over vendor daily bars, minute bars and the trading calendar.

Every query takes ``(spark, root)``.  Date-relative checks take ``as_of``
(default: today).  The ``*_SQL`` constants give the same results in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.operators import bars as bar_ops
from barforge.operators import quality as q
from barforge.plans.adjust import CLEAN_BARS_CTE, clean_bars, scanned_bars
from barforge.session import ensure_utc, materialize
from barforge.sources.tables import read_table


def _daily(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, "daily_bars")


def _days(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trading_days")


def trading_calendar(spark: SparkSession, root: str, start="2015-07-27", end="2024-12-31") -> DataFrame:
    """Exchange sessions within [start, end]."""
    return q.trading_calendar(_days(spark, root), start, end)


def top_tickers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` tickers with the most vendor daily rows."""
    return q.top_tickers(_daily(spark, root), k)


def missing_trading_days(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Expected sessions without any vendor daily row."""
    return q.missing_trading_days(_daily(spark, root), _days(spark, root), as_of)


def first_missing_dates(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The ten earliest missing sessions."""
    return q.first_missing_dates(_daily(spark, root), _days(spark, root), as_of)


def unexpected_dates(spark: SparkSession, root: str) -> DataFrame:
    """Vendor daily dates that are not exchange sessions."""
    return q.unexpected_dates(_daily(spark, root), _days(spark, root))


def date_coverage(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Which sessions the vendor daily table covers, misses or should not have."""
    return q.date_coverage(_daily(spark, root), _days(spark, root), as_of)


def weekend_dates(spark: SparkSession, root: str) -> DataFrame:
    """Distinct vendor daily dates on a weekend."""
    return q.weekend_dates(_daily(spark, root))


def ticker_date_coverage(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Session coverage of the ten tickers with the most daily rows."""
    return q.ticker_date_coverage(_daily(spark, root), _days(spark, root), as_of)


def minute_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker: NULL and zero-price cells, negative volumes and OHLC breaks in raw minute rows."""
    ensure_utc(spark)
    return q.minute_quality(read_table(spark, root, "minute_bars"))


def ohlc_violations(spark: SparkSession, root: str) -> DataFrame:
    """Vendor daily rows with inconsistent open, high, low and close."""
    return q.ohlc_violations(_daily(spark, root))


def volume_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Zero, negative and missing vendor daily volumes."""
    return q.volume_integrity(_daily(spark, root))


def extreme_volume(spark: SparkSession, root: str) -> DataFrame:
    """Daily rows above the exact 99.99th percentile of volume."""
    return q.extreme_volume(_daily(spark, root))


def yearly_volume_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per year: mean, median, standard deviation, min and max daily volume."""
    return q.yearly_volume_stats(_daily(spark, root))


def chronic_zero_volume(spark: SparkSession, root: str, limit: int = 50) -> DataFrame:
    """Tickers with more than ``limit`` zero-volume daily rows, ranked."""
    return q.chronic_zero_volume(_daily(spark, root), limit)


def worst_zero_volume(spark: SparkSession, root: str, limit: int = 50) -> DataFrame:
    """The ten chronic zero-volume tickers with the most zero-volume rows."""
    return q.worst_zero_volume(_daily(spark, root), limit)


def price_sanity(spark: SparkSession, root: str) -> DataFrame:
    """Daily rows with negative, zero, inconsistent or frozen prices."""
    return q.price_sanity(_daily(spark, root))


def price_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Penny and very high closes and exact close quantiles."""
    return q.price_distribution(_daily(spark, root))


def approx_close_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate close quantiles per year."""
    return q.approx_close_quantiles(_daily(spark, root))


def ticker_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker: first and last date, rows, mean volume and days active."""
    return q.ticker_lifecycle(_daily(spark, root))


def listing_status(spark: SparkSession, root: str, cutoff="2024-01-01") -> DataFrame:
    """All, active, delisted and new tickers against ``cutoff``."""
    return q.listing_status(_daily(spark, root), cutoff)


def lifecycle_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Tickers counted by how long they traded."""
    return q.lifecycle_buckets(_daily(spark, root))


def short_lived_tickers(spark: SparkSession, root: str) -> DataFrame:
    """The first ten tickers by name that traded under 30 days."""
    return q.short_lived_tickers(_daily(spark, root))


def data_freshness(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """How many days the vendor daily table lags ``as_of``."""
    return q.data_freshness(_daily(spark, root), as_of)


def stale_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Tickers whose daily data stops more than five days before the table's last date."""
    return q.stale_tickers(_daily(spark, root))


def session_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker, clean minute bars outside regular hours by session."""
    return q.session_counts(clean_bars(spark, root))


def minute_gaps(spark: SparkSession, root: str, across_days: bool = False) -> DataFrame:
    """Per ticker, gaps over two minutes between consecutive regular-hours bars."""
    return q.minute_gaps(bar_ops.regular_hours(clean_bars(spark, root)), across_days=across_days)


def reconcile_minute_daily(spark: SparkSession, root: str) -> DataFrame:
    """Regular-session rollups of minute bars compared with vendor daily bars from 2024 on."""
    # New York days begin after midnight UTC, so this bound on the stored time cuts none of them short.
    recent = scanned_bars(spark, root).where(F.col("ts") >= q.as_date(q.RECONCILE_FROM).cast("timestamp"))
    rollup = bar_ops.regular_session_ohlcv(bar_ops.dedup_by_exchange_day(recent))
    return q.reconcile_minute_daily(rollup, _daily(spark, root))


def approx_tickers_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct tickers and exact bars per New York date."""
    return q.approx_tickers_per_day(clean_bars(spark, root))


def audit_sample(spark: SparkSession, root: str, n: int = 50, seed: int = 0) -> DataFrame:
    """A repeatable sample of ``n`` path tickers for spot checks."""
    ensure_utc(spark)
    raw = read_table(spark, root, "minute_bars")
    from barforge.functions.columns import path_ticker

    return q.audit_sample(raw.select(path_ticker("src_file").alias("ticker")), n, seed)


def quote_spreads(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker and session, quote counts and the smallest valid relative spread."""
    return q.quote_spreads(read_table(spark, root, "quotes"))


def health_verdict(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Overall data health with every triggered reason."""
    daily, days = _daily(spark, root), _days(spark, root)
    # one pass over the regular-hours bars feeds both the reconciliation and the gap check
    summary = materialize(q.regular_day_summary(bar_ops.regular_hours(clean_bars(spark, root))))
    coverage = q.date_coverage(daily, days, as_of)
    recon = q.reconcile_minute_daily(summary.drop("gap_count", "max_gap"), daily)
    gaps = q.gaps_from_summary(summary)
    return q.health_verdict(coverage, recon, q.volume_integrity(daily), gaps)


# ---------------------------------------------------------------------------
# DuckDB statements of the same results

DAILY_CTE = """
WITH daily AS (
  SELECT ticker, date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM daily_bars
),
dd AS (SELECT DISTINCT date FROM daily),
expected AS (
  SELECT session_date AS date FROM trading_days
  WHERE session_date >= DATE '2015-07-27'
    AND session_date <= least(current_date, (SELECT max(date) FROM daily))
),
life AS (
  SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS rows,
         avg(volume) AS avg_volume, CAST(max(date) - min(date) AS INTEGER) AS days_active
  FROM daily GROUP BY ticker
),
bad AS (
  SELECT *, coalesce(high < low, false) OR coalesce(open > high, false) OR coalesce(open < low, false)
            OR coalesce(close > high, false) OR coalesce(close < low, false) AS inconsistent
  FROM daily
)
"""

TRADING_CALENDAR_SQL = """
SELECT session_date AS date, early_close FROM trading_days
WHERE session_date BETWEEN DATE '2015-07-27' AND DATE '2024-12-31'
"""

TOP_TICKERS_SQL = DAILY_CTE + """
SELECT ticker, rows, CAST(row_number() OVER (ORDER BY rows DESC, ticker) AS INTEGER) AS rank
FROM (SELECT ticker, count(*) AS rows FROM daily GROUP BY ticker)
QUALIFY rank <= 10
"""

MISSING_TRADING_DAYS_SQL = DAILY_CTE + """
SELECT date FROM expected WHERE date NOT IN (SELECT date FROM dd)
"""

FIRST_MISSING_DATES_SQL = DAILY_CTE + """
SELECT date, CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS rank
FROM (SELECT date FROM expected WHERE date NOT IN (SELECT date FROM dd))
QUALIFY rank <= 10
"""

UNEXPECTED_DATES_SQL = DAILY_CTE + """
SELECT date, count(*) AS rows FROM daily
WHERE date NOT IN (SELECT session_date FROM trading_days) GROUP BY date
"""

DATE_COVERAGE_SQL = DAILY_CTE + """
SELECT min(date) AS first_date, max(date) AS last_date, count(*) AS distinct_dates,
       (SELECT count(*) FROM expected) AS expected_sessions,
       (SELECT count(*) FROM expected WHERE date NOT IN (SELECT date FROM dd)) AS missing_sessions,
       (SELECT count(*) FROM dd WHERE date NOT IN (SELECT session_date FROM trading_days)) AS unexpected_dates
FROM dd
"""

WEEKEND_DATES_SQL = DAILY_CTE + """
SELECT count(*) AS weekend_dates FROM dd WHERE isodow(date) IN (6, 7)
"""

TICKER_DATE_COVERAGE_SQL = DAILY_CTE + """
, top AS (
  SELECT ticker FROM (SELECT ticker, count(*) AS n FROM daily GROUP BY ticker)
  ORDER BY n DESC, ticker LIMIT 10
),
td AS (SELECT DISTINCT ticker, date FROM daily WHERE ticker IN (SELECT ticker FROM top))
SELECT t.ticker,
       (SELECT count(*) FROM td WHERE td.ticker = t.ticker) AS total_days,
       (SELECT count(*) FROM expected e
         WHERE NOT EXISTS (SELECT 1 FROM td WHERE td.ticker = t.ticker AND td.date = e.date)) AS missing_days,
       (SELECT count(*) FROM td WHERE td.ticker = t.ticker) * 100.0 / (SELECT count(*) FROM expected) AS coverage_pct
FROM top t
"""

MINUTE_QUALITY_SQL = """
WITH r AS (
  SELECT NULLIF(regexp_extract(src_file, '(^|/)ticker=([^/]*)/', 2), '') AS ticker, ts,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM minute_bars
),
agg AS (
  SELECT ticker,
         sum((ts IS NULL)::INT + (open IS NULL)::INT + (high IS NULL)::INT + (low IS NULL)::INT
             + (close IS NULL)::INT + (volume IS NULL)::INT) AS null_cells,
         sum(coalesce((open = 0)::INT, 0) + coalesce((high = 0)::INT, 0) + coalesce((low = 0)::INT, 0)
             + coalesce((close = 0)::INT, 0)) AS zero_price_cells,
         count(*) FILTER (WHERE volume < 0) AS negative_volume,
         count(*) FILTER (WHERE coalesce(high < low, false) OR coalesce(open > high, false)
                          OR coalesce(open < low, false) OR coalesce(close > high, false)
                          OR coalesce(close < low, false)) AS ohlc_violations
  FROM r GROUP BY ticker
)
SELECT ticker, CAST(null_cells AS BIGINT) AS null_cells, CAST(zero_price_cells AS BIGINT) AS zero_price_cells,
       negative_volume, ohlc_violations
FROM agg WHERE null_cells > 0 OR zero_price_cells > 0 OR negative_volume > 0 OR ohlc_violations > 0
"""

OHLC_VIOLATIONS_SQL = DAILY_CTE + """
SELECT ticker, date, open, high, low, close, volume FROM bad WHERE inconsistent
"""

VOLUME_INTEGRITY_SQL = DAILY_CTE + """
SELECT count(*) FILTER (WHERE volume = 0) AS zero_volume,
       count(*) FILTER (WHERE volume < 0) AS negative_volume,
       count(*) FILTER (WHERE volume IS NULL) AS null_volume
FROM daily
"""

EXTREME_VOLUME_SQL = DAILY_CTE + """
, t AS (SELECT quantile_cont(volume, 0.9999) AS threshold FROM daily WHERE volume IS NOT NULL)
SELECT threshold, (SELECT count(*) FROM daily WHERE volume > t.threshold) AS extreme_rows FROM t
"""

YEARLY_VOLUME_STATS_SQL = DAILY_CTE + """
SELECT CAST(year(date) AS INTEGER) AS year,
       round_even(avg(volume), 0) AS mean, round_even(median(volume), 0) AS median,
       round_even(stddev_samp(volume), 0) AS std,
       round_even(min(volume), 0) AS min, round_even(max(volume), 0) AS max
FROM daily WHERE volume IS NOT NULL GROUP BY year(date)
"""

CHRONIC_ZERO_VOLUME_SQL = DAILY_CTE + """
SELECT ticker, zero_rows, CAST(row_number() OVER (ORDER BY zero_rows DESC, ticker) AS INTEGER) AS rank
FROM (SELECT ticker, count(*) AS zero_rows FROM daily WHERE volume = 0 GROUP BY ticker HAVING count(*) > 50)
"""

WORST_ZERO_VOLUME_SQL = CHRONIC_ZERO_VOLUME_SQL + " QUALIFY rank <= 10\n"

PRICE_SANITY_SQL = DAILY_CTE + """
SELECT count(*) FILTER (WHERE coalesce(open < 0, false) OR coalesce(high < 0, false)
                        OR coalesce(low < 0, false) OR coalesce(close < 0, false)) AS negative_price,
       count(*) FILTER (WHERE coalesce(open = 0, false) OR coalesce(high = 0, false)
                        OR coalesce(low = 0, false) OR coalesce(close = 0, false)) AS zero_price,
       count(*) FILTER (WHERE inconsistent) AS ohlc_violation,
       count(*) FILTER (WHERE coalesce(open = high AND high = low AND low = close AND volume > 0, false))
         AS frozen_price
FROM bad
"""

PRICE_DISTRIBUTION_SQL = DAILY_CTE + """
SELECT count(*) FILTER (WHERE close < 1) AS below_1, count(*) FILTER (WHERE close > 1000) AS above_1000,
       quantile_cont(close, 0.01) AS p01, quantile_cont(close, 0.25) AS p25, quantile_cont(close, 0.5) AS p50,
       quantile_cont(close, 0.75) AS p75, quantile_cont(close, 0.99) AS p99
FROM daily WHERE close IS NOT NULL
"""

TICKER_LIFECYCLE_SQL = DAILY_CTE + """
SELECT ticker, first_date, last_date, rows, avg_volume, days_active FROM life
"""

LISTING_STATUS_SQL = DAILY_CTE + """
SELECT count(*) AS total, count(*) FILTER (WHERE last_date >= DATE '2024-01-01') AS active,
       count(*) FILTER (WHERE last_date < DATE '2024-01-01') AS delisted,
       count(*) FILTER (WHERE first_date >= DATE '2024-01-01') AS new
FROM life
"""

LIFECYCLE_BUCKETS_SQL = DAILY_CTE + """
SELECT count(*) FILTER (WHERE days_active >= 0 AND days_active < 30) AS under_30,
       count(*) FILTER (WHERE days_active >= 30 AND days_active < 365) AS under_365,
       count(*) FILTER (WHERE days_active >= 365 AND days_active < 1825) AS under_1825,
       count(*) FILTER (WHERE days_active >= 1825) AS long
FROM life
"""

SHORT_LIVED_TICKERS_SQL = DAILY_CTE + """
SELECT ticker, first_date, last_date, days_active FROM life WHERE days_active < 30
ORDER BY ticker LIMIT 10
"""

DATA_FRESHNESS_SQL = DAILY_CTE + """
SELECT max(date) AS latest_date, CAST(current_date - max(date) AS INTEGER) AS days_behind,
       (current_date - max(date)) <= 5 AS is_current
FROM daily
"""

STALE_TICKERS_SQL = DAILY_CTE + """
SELECT count(*) FILTER (WHERE l >= m - INTERVAL 5 DAY) AS recent,
       count(*) FILTER (WHERE NOT (l >= m - INTERVAL 5 DAY)) AS stale
FROM (SELECT ticker, max(date) AS l FROM daily GROUP BY ticker), (SELECT max(date) AS m FROM daily)
"""

SESSION_COUNTS_SQL = CLEAN_BARS_CTE + """
SELECT ticker, session, count(*) AS bars FROM (
  SELECT ticker,
         CASE WHEN t >= TIME '04:00:00' AND t < TIME '09:30:00' THEN 'premarket'
              WHEN t >= TIME '09:30:00' AND t <= TIME '16:00:00' THEN 'regular'
              WHEN t > TIME '16:00:00' AND t <= TIME '20:00:00' THEN 'afterhours'
              ELSE 'overnight' END AS session
  FROM bars)
WHERE session <> 'regular' GROUP BY ticker, session
"""

MINUTE_GAPS_SQL = CLEAN_BARS_CTE + """
SELECT ticker, count(*) AS gap_count, max(gap) AS max_gap_minutes FROM (
  SELECT ticker,
         (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY ticker, d ORDER BY ts))) / 60000000.0 AS gap
  FROM bars WHERE t BETWEEN TIME '09:30:00' AND TIME '16:00:00')
WHERE gap > 2 GROUP BY ticker
"""

RECONCILE_SQL = CLEAN_BARS_CTE + """
, m AS (
  SELECT ticker, d AS date, arg_min_null(open, ts) AS open, max(high) AS high, min(low) AS low,
         arg_max_null(close, ts) AS close, sum(volume) AS volume, count(*) AS minute_count
  FROM bars WHERE t BETWEEN TIME '09:30:00' AND TIME '16:00:00' GROUP BY ticker, d
),
v AS (
  SELECT ticker, date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM daily_bars WHERE date >= DATE '2024-01-01'
)
SELECT m.ticker, m.date, m.minute_count,
       coalesce(abs(m.open - v.open) < 0.01, false) AS open_match,
       coalesce(abs(m.high - v.high) < 0.01, false) AS high_match,
       coalesce(abs(m.low - v.low) < 0.01, false) AS low_match,
       coalesce(abs(m.close - v.close) < 0.01, false) AS close_match,
       CASE WHEN v.volume > 0 THEN abs(m.volume - v.volume) / v.volume * 100 ELSE 0.0 END AS volume_diff_pct
FROM m JOIN v ON m.ticker = v.ticker AND m.date = v.date
"""

QUOTE_SPREADS_SQL = """
WITH q AS (
  SELECT ticker, date, CASE WHEN isnan(bid) THEN NULL ELSE bid END AS bid,
         CASE WHEN isnan(ask) THEN NULL ELSE ask END AS ask FROM quotes
)
SELECT ticker, date, count(*) AS quotes,
       count(*) FILTER (WHERE coalesce(bid > 0 AND ask >= bid, false)) AS valid,
       min((ask - bid) / ((ask + bid) / 2) * 100) FILTER (WHERE coalesce(bid > 0 AND ask >= bid, false))
         AS min_spread_pct
FROM q GROUP BY ticker, date
"""

HEALTH_VERDICT_SQL = CLEAN_BARS_CTE + """
, dly AS (SELECT ticker, date, CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume FROM daily_bars),
dd AS (SELECT DISTINCT date FROM daily_bars),
expected AS (
  SELECT session_date AS date FROM trading_days
  WHERE session_date >= DATE '2015-07-27' AND session_date <= least(current_date, (SELECT max(date) FROM dd))
),
m AS (
  SELECT ticker, d AS date, arg_max_null(close, ts) AS close
  FROM bars WHERE t BETWEEN TIME '09:30:00' AND TIME '16:00:00' GROUP BY ticker, d
),
recon AS (
  SELECT coalesce(abs(m.close - CASE WHEN isnan(v.close) THEN NULL ELSE v.close END) < 0.01, false) AS close_match
  FROM m JOIN daily_bars v ON m.ticker = v.ticker AND m.date = v.date WHERE v.date >= DATE '2024-01-01'
),
gaps AS (
  SELECT DISTINCT ticker FROM (
    SELECT ticker, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY ticker, d ORDER BY ts))) / 60000000.0 AS gap
    FROM bars WHERE t BETWEEN TIME '09:30:00' AND TIME '16:00:00') WHERE gap > 2
),
metrics AS (
  SELECT (SELECT count(*) FROM expected WHERE date NOT IN (SELECT date FROM dd)) AS mm,
         coalesce((SELECT count(*) FILTER (WHERE NOT close_match) * 1.0 / NULLIF(count(*), 0) FROM recon), 0) AS r,
         (SELECT count(*) FROM dly WHERE volume = 0) AS z,
         (SELECT count(*) FROM gaps) AS g
),
lists AS (
  SELECT list_filter([CASE WHEN mm > 10 THEN 'missing_sessions' END,
                      CASE WHEN r > 0.2 THEN 'close_mismatch' END], lambda x: x IS NOT NULL) AS critical_issues,
         list_filter([CASE WHEN z > 10000 THEN 'zero_volume' END,
                      CASE WHEN g > 5 THEN 'minute_gaps' END], lambda x: x IS NOT NULL) AS warnings
  FROM metrics
)
SELECT CASE WHEN len(critical_issues) > 0 THEN 'CRITICAL' WHEN len(warnings) > 0 THEN 'WARNING' ELSE 'GOOD' END
         AS overall_status, critical_issues, warnings
FROM lists
"""
