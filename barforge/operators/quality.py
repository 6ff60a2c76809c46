"""Data-quality checks over vendor daily bars, minute bars and the trading calendar.

Each check is a DataFrame -> DataFrame function.  One-row summaries are plain
global aggregates (partial per task, then merged), per-ticker results are
hash aggregates, and every "top N" is a bounded ``orderBy().limit()``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barforge.functions.columns import (
    OHLCV_COLUMNS,
    PRICE_COLUMNS,
    any_true,
    first_by_time,
    last_by_time,
    nan_to_null,
    ohlc_inconsistent,
    path_ticker,
    relative_spread_pct,
    valid_quote,
)
from barforge.functions.joins import MAX_BROADCAST_ROWS, has_at_most
from barforge.functions.ranking import exact_quantiles, ranked, top_k
from barforge.operators.bars import session_name, with_exchange_clock

CALENDAR_START = _dt.date(2015, 7, 27)
LISTING_CUTOFF = _dt.date(2024, 1, 1)
RECONCILE_FROM = _dt.date(2024, 1, 1)


def as_date(value) -> Column:
    """A date literal, or today's date when ``value`` is None."""
    if value is None:
        return F.current_date()
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


# ---------------------------------------------------------------------------
# Inputs


def clean_daily(daily: DataFrame) -> DataFrame:
    """Vendor daily bars with NaN measures turned into NULL."""
    return daily.select("ticker", "date", *[nan_to_null(c).alias(c) for c in OHLCV_COLUMNS])


def calendar(trading_days: DataFrame) -> DataFrame:
    return trading_days.select(F.col("session_date").alias("date"), "early_close")


def trading_calendar(trading_days: DataFrame, start=CALENDAR_START, end=_dt.date(2024, 12, 31)) -> DataFrame:
    """Sessions with start <= date <= end (empty when start > end)."""
    cal = calendar(trading_days)
    return cal.where((F.col("date") >= as_date(start)) & (F.col("date") <= as_date(end)))


def expected_sessions(daily: DataFrame, trading_days: DataFrame, as_of=None, start=CALENDAR_START) -> DataFrame:
    """Sessions from ``start`` to the earlier of ``as_of`` and the last daily date."""
    last = daily.agg(F.max("date")).scalar()
    cal = calendar(trading_days)
    return cal.where((F.col("date") >= as_date(start)) & (F.col("date") <= F.least(as_date(as_of), last))).select("date")


# ---------------------------------------------------------------------------
# Date coverage


def missing_trading_days(daily: DataFrame, trading_days: DataFrame, as_of=None) -> DataFrame:
    """Expected sessions with no daily row for any ticker."""
    dates = daily.select("date").distinct()
    return expected_sessions(daily, trading_days, as_of).join(dates, "date", "left_anti")


def first_missing_dates(daily: DataFrame, trading_days: DataFrame, as_of=None, k: int = 10) -> DataFrame:
    return top_k(missing_trading_days(daily, trading_days, as_of), k, [F.col("date")])


def unexpected_dates(daily: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Daily dates that are not sessions of the calendar, with their row counts."""
    per_date = daily.groupBy("date").agg(F.count(F.lit(1)).alias("rows"))
    return per_date.join(calendar(trading_days).select("date"), "date", "left_anti")


def date_coverage(daily: DataFrame, trading_days: DataFrame, as_of=None) -> DataFrame:
    dates = daily.select("date").distinct()
    expected = expected_sessions(daily, trading_days, as_of)
    missing = expected.join(dates, "date", "left_anti")
    unexpected = dates.join(calendar(trading_days).select("date"), "date", "left_anti")
    return dates.agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("distinct_dates"),
    ).select(
        "first_date",
        "last_date",
        "distinct_dates",
        expected.agg(F.count(F.lit(1))).scalar().alias("expected_sessions"),
        missing.agg(F.count(F.lit(1))).scalar().alias("missing_sessions"),
        unexpected.agg(F.count(F.lit(1))).scalar().alias("unexpected_dates"),
    )


def weekend_dates(daily: DataFrame) -> DataFrame:
    """Distinct dates on a Saturday or Sunday (``dayofweek`` 1 is Sunday, 7 Saturday)."""
    dates = daily.select("date").distinct()
    return dates.agg(F.count_if(F.dayofweek("date").isin(1, 7)).alias("weekend_dates"))


def top_tickers(daily: DataFrame, k: int = 10) -> DataFrame:
    per = daily.groupBy("ticker").agg(F.count(F.lit(1)).alias("rows"))
    return top_k(per, k, [F.col("rows").desc(), F.col("ticker")]).select("ticker", "rows", "rank")


def ticker_date_coverage(daily: DataFrame, trading_days: DataFrame, as_of=None, k: int = 10) -> DataFrame:
    """Coverage of the expected sessions for the ``k`` tickers with the most daily rows."""
    picked = top_tickers(daily, k).select("ticker")
    days = daily.join(F.broadcast(picked), "ticker", "left_semi").select("ticker", "date").distinct()
    expected = expected_sessions(daily, trading_days, as_of)
    n_expected = expected.agg(F.count(F.lit(1))).scalar()
    exp_flag = expected.withColumn("expected", F.lit(True))
    exp_side = F.broadcast(exp_flag) if has_at_most(expected, MAX_BROADCAST_ROWS) else exp_flag
    flagged = days.join(exp_side, "date", "left")
    per = flagged.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("total_days"),
        F.count_if(F.col("expected")).alias("matched"),
    )
    return per.select(
        "ticker",
        "total_days",
        (n_expected - F.col("matched")).alias("missing_days"),
        F.try_divide(F.col("total_days") * F.lit(100.0), n_expected.cast("double")).alias("coverage_pct"),
    )


# ---------------------------------------------------------------------------
# Volume and price sanity


def volume_integrity(daily: DataFrame) -> DataFrame:
    v = F.col("volume")
    return clean_daily(daily).agg(
        F.count_if(v == 0).alias("zero_volume"),
        F.count_if(v < 0).alias("negative_volume"),
        F.count_if(v.isNull()).alias("null_volume"),
    )


def extreme_volume(daily: DataFrame, q: float = 0.9999) -> DataFrame:
    """Rows whose volume is strictly above the exact table-wide ``q`` quantile; one row also for an empty table."""
    d = clean_daily(daily)
    threshold = F.lit(exact_quantiles(d, "volume", [q]).first()["q_0"]).cast("double")
    return d.agg(F.count_if(F.col("volume") > threshold).alias("extreme_rows")).select(threshold.alias("threshold"), "extreme_rows")


def yearly_volume_stats(daily: DataFrame) -> DataFrame:
    """Per calendar year: mean, median, sample std, min and max volume, rounded half to even."""
    d = clean_daily(daily).where(F.col("volume").isNotNull()).withColumn("year", F.year("date"))
    stats = d.groupBy("year").agg(
        F.avg("volume").alias("mean"),
        F.stddev_samp("volume").alias("std"),
        F.min("volume").alias("min"),
        F.max("volume").alias("max"),
    )
    medians = exact_quantiles(d, "volume", [0.5], group="year").select("year", F.col("q_0").alias("median"))
    out = stats.join(medians, "year")
    return out.select(
        F.col("year").cast("int").alias("year"),
        *[F.rint(c).alias(c) for c in ("mean", "median", "std", "min", "max")],
    )


def chronic_zero_volume(daily: DataFrame, limit: int = 50) -> DataFrame:
    """Tickers with more than ``limit`` zero-volume rows, ranked by that count."""
    per = (
        clean_daily(daily)
        .where(F.col("volume") == 0)
        .groupBy("ticker")
        .agg(F.count(F.lit(1)).alias("zero_rows"))
        .where(F.col("zero_rows") > limit)
    )
    return ranked(per, [F.col("zero_rows").desc(), F.col("ticker")]).select("ticker", "zero_rows", "rank")


def worst_zero_volume(daily: DataFrame, limit: int = 50, k: int = 10) -> DataFrame:
    per = (
        clean_daily(daily)
        .where(F.col("volume") == 0)
        .groupBy("ticker")
        .agg(F.count(F.lit(1)).alias("zero_rows"))
        .where(F.col("zero_rows") > limit)
    )
    return top_k(per, k, [F.col("zero_rows").desc(), F.col("ticker")]).select("ticker", "zero_rows", "rank")


def ohlc_violations(daily: DataFrame) -> DataFrame:
    d = clean_daily(daily)
    return d.where(ohlc_inconsistent())


def price_sanity(daily: DataFrame) -> DataFrame:
    p = [F.col(c) for c in PRICE_COLUMNS]
    o, h, l, c = p
    frozen = F.coalesce((o == h) & (h == l) & (l == c) & (F.col("volume") > 0), F.lit(False))
    return clean_daily(daily).agg(
        F.count_if(any_true(*[x < 0 for x in p])).alias("negative_price"),
        F.count_if(any_true(*[x == 0 for x in p])).alias("zero_price"),
        F.count_if(ohlc_inconsistent()).alias("ohlc_violation"),
        F.count_if(frozen).alias("frozen_price"),
    )


def price_distribution(daily: DataFrame, qs=(0.01, 0.25, 0.5, 0.75, 0.99)) -> DataFrame:
    d = clean_daily(daily).where(F.col("close").isNotNull())
    found = exact_quantiles(d, "close", qs).first()
    names = ["p01", "p25", "p50", "p75", "p99"] if tuple(qs) == (0.01, 0.25, 0.5, 0.75, 0.99) else [
        f"p{int(round(q * 100)):02d}" for q in qs
    ]
    counts = d.agg(
        F.count_if(F.col("close") < 1).alias("below_1"),
        F.count_if(F.col("close") > 1000).alias("above_1000"),
    )
    return counts.select("*", *[F.lit(found[f"q_{i}"]).cast("double").alias(n) for i, n in enumerate(names)])


def approx_close_quantiles(daily: DataFrame, qs=(0.01, 0.25, 0.5, 0.75, 0.99), accuracy: int = 10000) -> DataFrame:
    """Per year, ``percentile_approx`` of close (rank error at most n / accuracy)."""
    d = clean_daily(daily).where(F.col("close").isNotNull()).withColumn("year", F.year("date"))
    arr = F.percentile_approx("close", list(qs), accuracy).alias("qs")
    names = ["q01", "q25", "q50", "q75", "q99"]
    return d.groupBy("year").agg(arr).select(
        F.col("year").cast("int").alias("year"), *[F.col("qs")[i].alias(n) for i, n in enumerate(names)]
    )


# ---------------------------------------------------------------------------
# Ticker lifecycle and freshness


def ticker_lifecycle(daily: DataFrame) -> DataFrame:
    return (
        clean_daily(daily)
        .groupBy("ticker")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count(F.lit(1)).alias("rows"),
            F.avg("volume").alias("avg_volume"),
        )
        .withColumn("days_active", F.datediff("last_date", "first_date"))
    )


def listing_status(daily: DataFrame, cutoff=LISTING_CUTOFF) -> DataFrame:
    c = as_date(cutoff)
    return ticker_lifecycle(daily).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("last_date") >= c).alias("active"),
        F.count_if(F.col("last_date") < c).alias("delisted"),
        F.count_if(F.col("first_date") >= c).alias("new"),
    )


def lifecycle_buckets(daily: DataFrame) -> DataFrame:
    d = F.col("days_active")
    return ticker_lifecycle(daily).agg(
        F.count_if((d >= 0) & (d < 30)).alias("under_30"),
        F.count_if((d >= 30) & (d < 365)).alias("under_365"),
        F.count_if((d >= 365) & (d < 1825)).alias("under_1825"),
        F.count_if(d >= 1825).alias("long"),
    )


def short_lived_tickers(daily: DataFrame, max_days: int = 30, k: int = 10) -> DataFrame:
    short = ticker_lifecycle(daily).where(F.col("days_active") < max_days)
    return short.orderBy("ticker").limit(k).select("ticker", "first_date", "last_date", "days_active")


def data_freshness(daily: DataFrame, as_of=None, max_days: int = 5) -> DataFrame:
    latest = daily.agg(F.max("date").alias("latest_date"))
    return latest.select(
        "latest_date",
        F.datediff(as_date(as_of), F.col("latest_date")).alias("days_behind"),
    ).withColumn("is_current", F.col("days_behind") <= max_days)


def stale_tickers(daily: DataFrame, max_days: int = 5) -> DataFrame:
    last = daily.agg(F.max("date")).scalar()
    per = daily.groupBy("ticker").agg(F.max("date").alias("l"))
    recent = F.col("l") >= F.date_sub(last, max_days)
    return per.agg(F.count_if(recent).alias("recent"), F.count_if(~recent).alias("stale"))


# ---------------------------------------------------------------------------
# Minute-bar checks


def minute_quality(raw: DataFrame) -> DataFrame:
    """Per path ticker over raw rows (no dedup): NULL/NaN cells, zero prices, negative volume, OHLC breaks."""
    cols = {c: nan_to_null(c) for c in OHLCV_COLUMNS}
    rows = raw.select(path_ticker("src_file").alias("ticker"), "ts", *[v.alias(k) for k, v in cols.items()])
    null_cells = sum((F.col(c).isNull().cast("long") for c in ("ts", *OHLCV_COLUMNS)), F.lit(0))
    zero_cells = sum((F.coalesce((F.col(c) == 0).cast("long"), F.lit(0)) for c in PRICE_COLUMNS), F.lit(0))
    per = rows.groupBy("ticker").agg(
        F.sum(null_cells).alias("null_cells"),
        F.sum(zero_cells).alias("zero_price_cells"),
        F.count_if(F.col("volume") < 0).alias("negative_volume"),
        F.count_if(ohlc_inconsistent()).alias("ohlc_violations"),
    )
    return per.where(
        (F.col("null_cells") > 0)
        | (F.col("zero_price_cells") > 0)
        | (F.col("negative_volume") > 0)
        | (F.col("ohlc_violations") > 0)
    )


def session_counts(bars: DataFrame) -> DataFrame:
    """Per ticker and non-regular session, the number of clean bars."""
    s = with_exchange_clock(bars).withColumn("session", session_name())
    return s.where(F.col("session") != "regular").groupBy("ticker", "session").agg(F.count(F.lit(1)).alias("bars"))


def minute_gaps(regular_bars: DataFrame, max_gap_minutes: float = 2.0, across_days: bool = False) -> DataFrame:
    """Per ticker, gaps of more than ``max_gap_minutes`` between consecutive regular-hours bars.

    Consecutive pairs are found with ``lag`` inside (ticker, date) windows,
    which hold at most one session of bars each.  With ``across_days`` the
    pairs spanning two days are added from a per-day (first, last) table,
    so no window ever covers a whole ticker.
    """
    dated = with_exchange_clock(regular_bars).select("ticker", "date", "ts")
    w = Window.partitionBy("ticker", "date").orderBy("ts")
    micros = F.unix_micros("ts")
    step = (micros - F.lag(micros).over(w)) / F.lit(60_000_000.0)
    pairs = dated.select("ticker", step.alias("gap"))
    if across_days:
        days = dated.groupBy("ticker", "date").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        wd = Window.partitionBy("ticker").orderBy("date")
        cross = days.select(
            "ticker",
            ((F.unix_micros("first_ts") - F.lag(F.unix_micros("last_ts")).over(wd)) / F.lit(60_000_000.0)).alias("gap"),
        )
        pairs = pairs.unionByName(cross)
    gaps = pairs.where(F.col("gap") > max_gap_minutes)
    return gaps.groupBy("ticker").agg(F.count(F.lit(1)).alias("gap_count"), F.max("gap").alias("max_gap_minutes"))


def regular_day_summary(regular_bars: DataFrame, max_gap_minutes: float = 2.0) -> DataFrame:
    """Per ticker and exchange date of regular-hours bars: the session rollup and that day's gaps.

    The rollup columns equal :func:`barforge.operators.bars.regular_session_ohlcv`;
    ``gap_count`` and ``max_gap`` count and measure the steps of more than
    ``max_gap_minutes`` between consecutive bars of the day, as
    :func:`minute_gaps` does.  The ``lag`` window and the aggregate both
    group by (ticker, date), so the bars are shuffled once for both.  The
    result has one row per ticker-day, so the reconciliation and the gap
    check can share it instead of each reading the bars.
    """
    dated = with_exchange_clock(regular_bars)
    w = Window.partitionBy("ticker", "date").orderBy("ts")
    micros = F.unix_micros("ts")
    step = (micros - F.lag(micros).over(w)) / F.lit(60_000_000.0)
    big = F.col("_step") > max_gap_minutes
    return dated.withColumn("_step", step).groupBy("ticker", "date").agg(
        first_by_time("open", skip_nulls=False).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        last_by_time("close", skip_nulls=False).alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("minute_count"),
        F.count_if(big).alias("gap_count"),
        F.max(F.when(big, F.col("_step"))).alias("max_gap"),
    )


def all_day_summary(bars: DataFrame, max_gap_minutes: float = 2.0) -> DataFrame:
    """:func:`regular_day_summary` plus bars per non-regular session, from one pass over every bar.

    Regular-hours columns aggregate the 09:30-16:00 bars only (the gap step
    runs from the previous regular bar of the day); ``premarket``,
    ``afterhours`` and ``overnight`` count the other bars.  Days without a
    regular bar have ``minute_count`` 0.
    """
    clocked = with_exchange_clock(bars)
    reg = session_name() == "regular"
    before = Window.partitionBy("ticker", "date").orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    micros = F.unix_micros("ts")
    prev_regular = F.last(F.when(reg, micros), ignorenulls=True).over(before)
    x = clocked.select(
        "ticker", "date", "ts", "open", "high", "low", "close", "volume",
        reg.alias("_reg"), session_name().alias("_session"),
        F.when(reg, (micros - prev_regular) / F.lit(60_000_000.0)).alias("_step"),
    )
    r = F.col("_reg")
    big = F.col("_step") > max_gap_minutes
    return x.groupBy("ticker", "date").agg(
        F.min_by(F.col("open"), F.when(r, F.col("ts"))).alias("open"),
        F.max(F.when(r, F.col("high"))).alias("high"),
        F.min(F.when(r, F.col("low"))).alias("low"),
        F.max_by(F.col("close"), F.when(r, F.col("ts"))).alias("close"),
        F.sum(F.when(r, F.col("volume"))).alias("volume"),
        F.count_if(r).alias("minute_count"),
        F.count_if(big).alias("gap_count"),
        F.max(F.when(big, F.col("_step"))).alias("max_gap"),
        *[F.count_if(F.col("_session") == s).alias(s) for s in ("premarket", "afterhours", "overnight")],
    )


def gaps_from_summary(summary: DataFrame) -> DataFrame:
    """:func:`minute_gaps` (within days) from a :func:`regular_day_summary` table."""
    return (
        summary.where(F.col("gap_count") > 0)
        .groupBy("ticker")
        .agg(F.sum("gap_count").alias("gap_count"), F.max("max_gap").alias("max_gap_minutes"))
    )


def reconcile_minute_daily(regular_daily: DataFrame, daily: DataFrame, since=RECONCILE_FROM, tol: float = 0.01) -> DataFrame:
    """Regular-session rollups of minute bars against vendor daily bars, one row per vendor row."""
    m = regular_daily.select(
        "ticker", "date", "minute_count", *[F.col(c).alias(f"m_{c}") for c in OHLCV_COLUMNS]
    )
    d = clean_daily(daily).where(F.col("date") >= as_date(since))
    j = m.join(d, ["ticker", "date"], "inner")

    def match(c: str) -> Column:
        return F.coalesce(F.abs(F.col(f"m_{c}") - F.col(c)) < tol, F.lit(False)).alias(f"{c}_match")

    vol = F.when(
        F.col("volume") > 0, F.abs(F.col("m_volume") - F.col("volume")) / F.col("volume") * F.lit(100.0)
    ).otherwise(F.lit(0.0))
    return j.select(
        "ticker", "date", "minute_count", *[match(c) for c in PRICE_COLUMNS], vol.alias("volume_diff_pct")
    )


def approx_tickers_per_day(bars: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per exchange date: approximate distinct tickers (HyperLogLog++) and the exact bar count."""
    dated = with_exchange_clock(bars)
    return dated.groupBy("date").agg(
        F.approx_count_distinct("ticker", rsd).alias("tickers"), F.count(F.lit(1)).alias("bars")
    )


def audit_sample(tickers: DataFrame, n: int = 50, seed: int = 0) -> DataFrame:
    """``n`` distinct tickers drawn without replacement, repeatably.

    Each ticker's draw order is a seeded 64-bit hash of the ticker, so every
    candidate is equally likely, the same seed gives the same sample however
    the data is partitioned, and the top-n is merged per partition.
    """
    distinct = tickers.select("ticker").where(F.col("ticker").isNotNull()).distinct()
    key = F.xxhash64(F.lit(int(seed)), F.col("ticker"))
    return distinct.orderBy(key, "ticker").limit(int(n)).select("ticker")


# ---------------------------------------------------------------------------
# Quotes


def quote_spreads(quotes: DataFrame) -> DataFrame:
    """Per ticker and date: quote rows, valid rows and the smallest relative spread of valid rows."""
    q = quotes.select("ticker", "date", nan_to_null("bid").alias("bid"), nan_to_null("ask").alias("ask"))
    ok = valid_quote()
    return q.groupBy("ticker", "date").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.count_if(ok).alias("valid"),
        F.min(F.when(ok, relative_spread_pct())).alias("min_spread_pct"),
    )


# ---------------------------------------------------------------------------
# Verdict


def health_verdict(
    coverage: DataFrame,
    reconciliation: DataFrame,
    volume: DataFrame,
    gaps: DataFrame,
    max_missing_sessions: int = 10,
    max_close_mismatch: float = 0.2,
    max_zero_volume: int = 10000,
    max_gap_tickers: int = 5,
) -> DataFrame:
    """Overall status with the reasons that triggered it.

    CRITICAL when sessions are missing or closes disagree too often, else
    WARNING on many zero volumes or many tickers with gaps, else GOOD.  The
    one-row inputs are combined as scalar subqueries.
    """
    share = reconciliation.agg(
        F.coalesce(F.try_divide(F.count_if(~F.col("close_match")).cast("double"), F.count(F.lit(1)).cast("double")), F.lit(0.0))
    ).scalar()
    m = F.col("missing_sessions")
    z = volume.select("zero_volume").scalar()
    g = gaps.agg(F.count(F.lit(1))).scalar()
    critical = F.array_compact(
        F.array(
            F.when(m > max_missing_sessions, F.lit("missing_sessions")),
            F.when(share > max_close_mismatch, F.lit("close_mismatch")),
        )
    )
    warnings = F.array_compact(
        F.array(
            F.when(z > max_zero_volume, F.lit("zero_volume")),
            F.when(g > max_gap_tickers, F.lit("minute_gaps")),
        )
    )
    out = coverage.select(critical.alias("critical_issues"), warnings.alias("warnings"))
    status = (
        F.when(F.size("critical_issues") > 0, "CRITICAL").when(F.size("warnings") > 0, "WARNING").otherwise("GOOD")
    )
    return out.select(status.alias("overall_status"), "critical_issues", "warnings")
