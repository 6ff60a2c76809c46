"""The morning momentum scanner: features, screens, selection, sweeps and the per-date job.

Queries take ``(spark, root)``.  Features are computed on split-adjusted
bars; ``morning_scan`` recomputes one date from the data known by its cutoff
only.  The ``*_SQL`` constants give the same results in DuckDB.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.functions.columns import REGULAR_START, hhmm_seconds, pct_change
from barforge.operators import bars as bar_ops
from barforge.operators import continuation as cont
from barforge.operators import signals as sig
from barforge.operators import splits as split_ops
from barforge.plans.adjust import CLEAN_BARS_CTE, adjust_minute_bars, clean_bars, clean_split_table, scanned_bars
from barforge.session import ensure_utc, materialize
from barforge.sinks import parquet as sink
from barforge.sources import minute as minute_src
from barforge.sources.tables import read_table

SELECTION_COLUMNS = ("ticker", "date", "rank", "p_surge", "rules")


class Inputs:
    """Adjusted bars and side tables of one data folder, built lazily and shared by the features."""

    def __init__(self, spark: SparkSession, root: str, bars: DataFrame | None = None, splits: DataFrame | None = None):
        ensure_utc(spark)
        self.spark, self.root = spark, root
        self.bars = bars if bars is not None else clean_bars(spark, root)
        self.splits = splits if splits is not None else clean_split_table(spark, root)
        self.adjusted = bar_ops.with_exchange_clock(adjust_minute_bars(self.bars, self.splits, keep_date=True))
        self.daily = bar_ops.daily_ohlcv(self.adjusted.drop("sod", "minute_of_day"))
        self._mornings: dict[str, DataFrame] = {}

    @cached_property
    def fundamentals(self) -> DataFrame:
        return read_table(self.spark, self.root, "fundamentals")

    @cached_property
    def quotes(self) -> DataFrame:
        return read_table(self.spark, self.root, "quotes")

    @cached_property
    def catalysts(self) -> DataFrame:
        return read_table(self.spark, self.root, "catalysts")

    def mornings(self, cutoff: str = "10:00") -> DataFrame:
        """Per ticker-day morning table, built once per cutoff and materialized.

        Surge, relative volume, retracement, screens and risk filters all read
        it; column pruning gives each of them a slightly different plan, so
        without materializing every consumer would scan and shuffle the minute
        bars again.  The table has one row per ticker-day, far smaller than
        the bars (see :func:`barforge.session.materialize`).
        """
        if cutoff not in self._mornings:
            self._mornings[cutoff] = materialize(sig.morning_features(self.adjusted, cutoff))
        return self._mornings[cutoff]

    def surge(self, cutoff: str = "10:00") -> DataFrame:
        return self.mornings(cutoff).select(
            "ticker", "date", "day_open", "price_cutoff", "p_surge", "morning_volume", "morning_high"
        )

    def rel(self, cutoff: str = "10:00") -> DataFrame:
        return sig.relative_volume(self.surge(cutoff))

    def retr(self, cutoff: str = "10:00") -> DataFrame:
        return self.mornings(cutoff).select("ticker", "date", "retrace_pct", "below_open")

    def features(self, cutoff: str = "10:00") -> DataFrame:
        return sig.screen_features(self.surge(cutoff), self.rel(cutoff), self.retr(cutoff), self.fundamentals)

    def screens(self, cutoff: str = "10:00") -> DataFrame:
        return sig.momentum_screens(self.features(cutoff))

    def risk(self, cutoff: str = "10:00") -> DataFrame:
        return sig.risk_filters(self.surge(cutoff), self.rel(cutoff), self.quotes, self.catalysts)

    def selection(self, cutoff: str = "10:00", k: int = 10) -> DataFrame:
        return sig.daily_selection(self.risk(cutoff), self.screens(cutoff), k)


def morning_surge(spark: SparkSession, root: str, cutoff: str = "10:00") -> DataFrame:
    """Per ticker and session: gain from the open to the cutoff and the morning volume."""
    # alone, the surge needs no per-bar window: a hash aggregate with a map-side partial step suffices
    return sig.morning_surge(Inputs(spark, root).adjusted, cutoff)


def relative_volume(spark: SparkSession, root: str) -> DataFrame:
    """Morning volume against the ticker's previous ten mornings."""
    return sig.relative_volume(sig.morning_surge(Inputs(spark, root).adjusted))


def gap_up(spark: SparkSession, root: str) -> DataFrame:
    """Open of each adjusted daily bar against the previous close."""
    return sig.gap_up(Inputs(spark, root).daily)


def close_strength(spark: SparkSession, root: str) -> DataFrame:
    """Close below the high, in percent, per adjusted daily bar."""
    return sig.close_strength(Inputs(spark, root).daily)


def retracement(spark: SparkSession, root: str) -> DataFrame:
    """Morning gain given back by the cutoff, and a fall below the open after the peak."""
    return Inputs(spark, root).retr()


def technical_context(spark: SparkSession, root: str, short: int = 50, long: int = 200, lookback: int = 252) -> DataFrame:
    """Moving averages, breakouts and new highs per adjusted daily bar."""
    return sig.technical_context(Inputs(spark, root).daily, short, long, lookback)


def stock_profile_filter(spark: SparkSession, root: str) -> DataFrame:
    """Morning rows of small, cheap technology and biotechnology companies."""
    inp = Inputs(spark, root)
    return sig.stock_profile_filter(inp.surge(), inp.fundamentals)


def momentum_screens(spark: SparkSession, root: str) -> DataFrame:
    """The three momentum rules applied to every ticker-session as of the cutoff."""
    return Inputs(spark, root).screens()


def staged_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Two-stage morning filter: strong on volume, then gains held."""
    inp = Inputs(spark, root)
    return sig.staged_funnel(inp.surge(), inp.rel(), inp.retr(), sig.gap_up(inp.daily))


def risk_filters(spark: SparkSession, root: str) -> DataFrame:
    """Morning rows that pass the liquidity, heat, price and volume filters."""
    return Inputs(spark, root).risk()


def daily_selection(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Up to ``k`` candidates per session, ranked by morning surge."""
    return Inputs(spark, root).selection(k=k)


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Signals, hit rates and mean returns over a grid of surge and relative-volume thresholds."""
    inp = Inputs(spark, root)
    return sig.threshold_sweep(inp.surge(), inp.rel(), inp.daily)


def threshold_search(spark: SparkSession, root: str, holdout_fraction: float = 0.25, min_signals: int = 5) -> DataFrame:
    """Every surge and relative-volume threshold pair scored on earlier dates and checked on held-out later ones."""
    inp = Inputs(spark, root)
    return sig.threshold_search(inp.surge(), inp.rel(), inp.daily, holdout_fraction=holdout_fraction,
                                min_signals=min_signals)


def scan_outcomes(spark: SparkSession, root: str, cutoff: str = "10:00", k: int = 10) -> DataFrame:
    """Every risk-filtered morning candidate with its selection rank and what the rest of its session did.

    Returns the move from the cutoff price to the session close, and the
    worst drawdown and best run-up after the cutoff, all in percent of the
    cutoff price.  ``rank`` is NULL for candidates the daily selection did
    not pick.
    """
    inp = Inputs(spark, root)
    risk = inp.risk(cutoff).select("ticker", "date", "p_surge")
    picks = inp.selection(cutoff, k).select("ticker", "date", "rank")
    price = inp.surge(cutoff).select("ticker", "date", "price_cutoff")
    after = sig.day_outcomes(inp.adjusted, risk, cutoff)
    j = (
        risk.join(picks, ["ticker", "date"], "left")
        .join(price, ["ticker", "date"], "left")
        .join(after, ["ticker", "date"], "left")
    )
    p = F.col("price_cutoff")
    return j.select(
        "ticker",
        "date",
        "rank",
        "p_surge",
        "price_cutoff",
        "session_close",
        pct_change(F.col("session_close"), p).alias("ret_close"),
        pct_change(F.col("low_after"), p).alias("max_drawdown"),
        pct_change(F.col("high_after"), p).alias("max_runup"),
    )


def continuation_examples(spark: SparkSession, root: str, min_surge: float = 2.0) -> DataFrame:
    """Screened ticker-days with their cutoff features and whether the surge held into the session close.

    Prices and volumes are those of the day itself, so a later split changes none of them; ratios
    between days come from adjusted bars, in which such a split cancels.
    """
    inp = Inputs(spark, root)
    unsplit = bar_ops.with_exchange_clock(adjust_minute_bars(inp.bars, inp.splits.limit(0), keep_date=True))
    mornings = materialize(sig.mornings_known_then(unsplit, inp.adjusted))
    rel = sig.relative_volume(mornings.select("ticker", "date", F.col("adj_volume").alias("morning_volume")))
    surge = mornings.select("ticker", "date", "day_open", "price_cutoff", "p_surge", "morning_volume", "morning_high")
    features = sig.screen_features(surge, rel.select("ticker", "date", "v_rel"),
                                   mornings.select("ticker", "date", "retrace_pct", "below_open"), inp.fundamentals)
    session = bar_ops.regular_session_ohlcv(unsplit.drop("sod", "minute_of_day"))
    return cont.continuation_examples(features, sig.gap_up(inp.daily), session, inp.quotes, inp.catalysts, min_surge)


def continuation_model(spark: SparkSession, root: str, min_surge: float = 2.0, holdout_fraction: float = 0.25) -> DataFrame:
    """Probability that each screened morning surge continues into the close, fitted on earlier dates."""
    return cont.fit_and_score(continuation_examples(spark, root, min_surge), holdout_fraction)


def entry_exit_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Mean return of the basic screen for each entry and exit time."""
    inp = Inputs(spark, root)
    basic = inp.screens().where(F.col("rule") == "basic").select("ticker", "date")
    return sig.entry_exit_sweep(basic, inp.adjusted, inp.daily)


def split_volume_check(spark: SparkSession, root: str, sessions: int = 5) -> DataFrame:
    """Adjusted mean close and volume in the sessions around each split, and the price jump across it."""
    splits = clean_split_table(spark, root)
    split_bars = scanned_bars(spark, root).join(splits.select("ticker").distinct(), "ticker", "left_semi")
    inp = Inputs(spark, root, bars=bar_ops.dedup_by_exchange_day(split_bars), splits=splits)
    return sig.split_continuity(inp.daily, split_ops.split_factors(splits), sessions)


# ---------------------------------------------------------------------------
# The per-date scanner job


def inputs_known_by(spark: SparkSession, root: str, date: _dt.date, cutoff: str = "10:00") -> Inputs:
    """Inputs restricted to what is known at ``cutoff`` on ``date``.

    Bars: earlier dates, plus that date's bars starting before the cutoff.
    Splits, company snapshots, quotes and news dated after the date are
    dropped, so the scan never looks ahead.
    """
    ensure_utc(spark)
    scanned = minute_src.scan_minute_bars(read_table(spark, root, "minute_bars"))
    clocked = bar_ops.with_exchange_clock(scanned)
    d = F.lit(date)
    known = clocked.where((F.col("date") < d) | ((F.col("date") == d) & (F.col("sod") < hhmm_seconds(cutoff))))
    # Only morning-window bars feed the scan; the rest is dropped before the shuffle.
    known = known.where((F.col("sod") >= REGULAR_START) & (F.col("sod") < hhmm_seconds(cutoff)))
    bars = bar_ops.dedup_by_exchange_day(known.drop("date", "sod", "minute_of_day"))
    splits = clean_split_table(spark, root).where(F.col("date") <= d)
    inp = Inputs(spark, root, bars=bars, splits=splits)
    inp.fundamentals = inp.fundamentals.where(F.col("as_of") <= d)
    inp.quotes = inp.quotes.where(F.col("date") <= d)
    inp.catalysts = inp.catalysts.where(F.col("date") <= d)
    return inp


def latest_bar_date(spark: SparkSession, root: str) -> _dt.date:
    """The latest exchange date with a minute bar."""
    from barforge.functions.columns import exchange_date

    raw = read_table(spark, root, "minute_bars")
    return raw.agg(F.max(exchange_date("ts")).alias("d")).first()["d"]


def morning_scan(spark: SparkSession, root: str, date: _dt.date | str | None = None, cutoff: str = "10:00", k: int = 10) -> DataFrame:
    """The day's selected candidates, computed only from data known by the cutoff of ``date``.

    ``date`` defaults to the latest date with bars.
    """
    ensure_utc(spark)
    if date is None:
        date = latest_bar_date(spark, root)
    if isinstance(date, str):
        date = _dt.date.fromisoformat(date)
    inp = inputs_known_by(spark, root, date, cutoff)
    return inp.selection(cutoff, k).where(F.col("date") == F.lit(date)).select(*SELECTION_COLUMNS)


def run_morning_scan(spark: SparkSession, root: str, out_path: str, date, cutoff: str = "10:00", k: int = 10) -> DataFrame:
    """Write one date's candidates into a table partitioned by date, replacing only that date."""
    picks = morning_scan(spark, root, date, cutoff, k)
    # Written to the date's own folder, so that a date without candidates replaces earlier ones too.
    picks.drop("date").write.mode("overwrite").option("compression", "zstd").parquet(f"{out_path}/date={date}")
    return picks


# ---------------------------------------------------------------------------
# DuckDB statements of the same results

SIGNALS_CTE = CLEAN_BARS_CTE + """
, win AS (SELECT * FROM adjusted WHERE t >= TIME '09:30:00' AND t < TIME '10:00:00'),
surge0 AS (
  SELECT ticker, d AS date,
         arg_min(open, ts) FILTER (WHERE open IS NOT NULL) AS day_open,
         arg_max(close, ts) FILTER (WHERE close IS NOT NULL) AS price_cutoff,
         coalesce(sum(volume), 0.0) AS morning_volume, max(high) AS morning_high
  FROM win GROUP BY ticker, d
),
surge AS (SELECT *, CASE WHEN day_open > 0 THEN (price_cutoff / day_open - 1) * 100 END AS p_surge FROM surge0),
rel0 AS (
  SELECT ticker, date, morning_volume,
         CASE WHEN count(*) OVER w = 10 THEN avg(morning_volume) OVER w END AS baseline
  FROM surge WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
),
rel AS (SELECT *, CASE WHEN baseline <> 0 THEN morning_volume / baseline END AS v_rel FROM rel0),
peak AS (
  SELECT w.ticker, w.d AS date, min(w.ts) AS peak_ts
  FROM win w JOIN surge s ON s.ticker = w.ticker AND s.date = w.d AND w.high = s.morning_high
  GROUP BY w.ticker, w.d
),
retr AS (
  SELECT s.ticker, s.date,
         CASE WHEN s.morning_high - s.day_open > 0
              THEN (s.morning_high - s.price_cutoff) / (s.morning_high - s.day_open) * 100 END AS retrace_pct,
         coalesce((SELECT bool_or(w.low < s.day_open) FROM win w
                   WHERE w.ticker = s.ticker AND w.d = s.date AND w.ts > p.peak_ts), false) AS below_open
  FROM surge s LEFT JOIN peak p ON p.ticker = s.ticker AND p.date = s.date
),
daily_adj AS (
  SELECT ticker, d AS date,
         arg_min(open, ts) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
         arg_max(close, ts) FILTER (WHERE close IS NOT NULL) AS close, coalesce(sum(volume), 0.0) AS volume
  FROM adjusted GROUP BY ticker, d
),
fund AS (
  SELECT ticker, as_of, CASE WHEN isnan(f_size) THEN NULL ELSE f_size END AS f_size,
         CASE WHEN isnan(m_cap) THEN NULL ELSE m_cap END AS m_cap, lower(trim(sector)) AS sector,
         CASE WHEN isnan(short_interest) THEN NULL ELSE short_interest END AS short_interest
  FROM fundamentals
),
snap AS (
  SELECT s.ticker, s.date, f.f_size, f.m_cap, f.sector, f.short_interest
  FROM surge s ASOF LEFT JOIN fund f ON s.ticker = f.ticker AND s.date >= f.as_of
),
feat AS (
  SELECT s.*, r.v_rel, t.retrace_pct, t.below_open, n.f_size, n.m_cap, n.sector, n.short_interest,
         CASE WHEN s.morning_high <> 0 THEN (s.morning_high - s.price_cutoff) * 100 / s.morning_high END AS r_cut
  FROM surge s JOIN rel r USING (ticker, date) JOIN retr t USING (ticker, date) JOIN snap n USING (ticker, date)
),
screens AS (
  SELECT ticker, date, 'basic' AS rule, p_surge FROM feat WHERE p_surge > 5 AND v_rel > 2 AND v_rel < 10
  UNION ALL
  SELECT ticker, date, 'low_float', p_surge FROM feat WHERE p_surge > 3 AND f_size < 20 AND r_cut < 5
  UNION ALL
  SELECT ticker, date, 'clean', p_surge FROM feat WHERE p_surge > 5 AND below_open = false AND m_cap < 2
),
risk AS (
  SELECT s.ticker, s.date, s.p_surge, r.v_rel,
         EXISTS (SELECT 1 FROM catalysts c WHERE c.ticker = s.ticker
                 AND (c.date = s.date OR c.date = s.date - INTERVAL 1 DAY)) AS news
  FROM surge s JOIN rel r USING (ticker, date)
  WHERE EXISTS (SELECT 1 FROM quotes q WHERE q.ticker = s.ticker AND q.date = s.date
                AND q.bid > 0 AND q.ask >= q.bid AND (q.ask - q.bid) / ((q.ask + q.bid) / 2) * 100 < 2)
    AND r.v_rel < 10 AND s.price_cutoff >= 1 AND s.morning_volume >= 100000
),
risk_kept AS (SELECT * FROM risk WHERE v_rel <= 5 OR news)
"""

MORNING_SURGE_SQL = SIGNALS_CTE + """
SELECT ticker, date, day_open, price_cutoff, p_surge, morning_volume, morning_high FROM surge
"""

RELATIVE_VOLUME_SQL = SIGNALS_CTE + """
SELECT ticker, date, morning_volume, baseline, v_rel FROM rel
"""

GAP_UP_SQL = SIGNALS_CTE + """
SELECT ticker, date, prev_close, CASE WHEN prev_close > 0 THEN (open / prev_close - 1) * 100 END AS gap_pct
FROM (SELECT ticker, date, open, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close FROM daily_adj)
"""

CLOSE_STRENGTH_SQL = SIGNALS_CTE + """
SELECT ticker, date, CASE WHEN high > 0 AND close IS NOT NULL THEN (high - close) / high * 100 END AS r_close
FROM daily_adj
"""

RETRACEMENT_SQL = SIGNALS_CTE + """
SELECT ticker, date, retrace_pct, below_open FROM retr
"""

TECHNICAL_CONTEXT_SQL = SIGNALS_CTE + """
, base AS (
  SELECT ticker, date, close,
         CASE WHEN count(close) OVER s = 50 THEN avg(close) OVER s END AS ma_short,
         CASE WHEN count(close) OVER l = 200 THEN avg(close) OVER l END AS ma_long,
         max(high) OVER p AS prior_high, count(*) OVER p AS prior_rows
  FROM daily_adj
  WINDOW s AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
         l AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW),
         p AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 252 PRECEDING AND 1 PRECEDING)
),
lagged AS (
  SELECT *, lag(close) OVER o AS pc, lag(ma_short) OVER o AS pm FROM base
  WINDOW o AS (PARTITION BY ticker ORDER BY date)
)
SELECT ticker, date, ma_short, ma_long,
       CASE WHEN pc IS NOT NULL AND pm IS NOT NULL AND close IS NOT NULL AND ma_short IS NOT NULL
            THEN pc <= pm AND close > ma_short END AS breakout,
       CASE WHEN prior_rows > 0 THEN close > prior_high END AS new_high
FROM lagged
"""

STOCK_PROFILE_FILTER_SQL = SIGNALS_CTE + """
SELECT s.ticker, s.date, s.p_surge, n.f_size, n.m_cap, n.sector, n.short_interest
FROM surge s JOIN snap n USING (ticker, date)
WHERE n.f_size < 50 AND n.m_cap < 3 AND s.price_cutoff BETWEEN 1 AND 20
  AND n.sector IN ('technology', 'biotechnology')
"""

MOMENTUM_SCREENS_SQL = SIGNALS_CTE + """
SELECT ticker, date, rule, p_surge FROM screens
"""

STAGED_FUNNEL_SQL = SIGNALS_CTE + """
, gaps AS (
  SELECT ticker, date,
         CASE WHEN lag(close) OVER (PARTITION BY ticker ORDER BY date) > 0
              THEN (open / lag(close) OVER (PARTITION BY ticker ORDER BY date) - 1) * 100 END AS gap_pct
  FROM daily_adj
),
j AS (
  SELECT s.*, r.v_rel, t.retrace_pct, g.gap_pct
  FROM surge s JOIN rel r USING (ticker, date) JOIN retr t USING (ticker, date)
  LEFT JOIN gaps g USING (ticker, date)
)
SELECT ticker, date,
       CAST(CASE WHEN coalesce(price_cutoff >= day_open, false) AND coalesce(retrace_pct < 50, false)
                 THEN 2 ELSE 1 END AS INTEGER) AS stage
FROM j
WHERE (coalesce(gap_pct > 3, false) OR coalesce(p_surge > 5, false))
  AND coalesce(morning_volume > 1000000, false) AND coalesce(price_cutoff > 1, false) AND coalesce(v_rel <= 2, false)
"""

RISK_FILTERS_SQL = SIGNALS_CTE + """
SELECT ticker, date, p_surge, v_rel, news FROM risk_kept
"""

DAILY_SELECTION_SQL = SIGNALS_CTE + """
, rules AS (SELECT ticker, date, list_sort(list_distinct(list(rule))) AS rules FROM screens GROUP BY ticker, date),
cand AS (SELECT k.ticker, k.date, k.p_surge, r.rules FROM risk_kept k JOIN rules r USING (ticker, date))
SELECT ticker, date, CAST(row_number() OVER (PARTITION BY date ORDER BY p_surge DESC NULLS LAST, ticker) AS INTEGER) AS rank,
       p_surge, rules
FROM cand QUALIFY rank <= 10
"""

SCAN_OUTCOMES_SQL = SIGNALS_CTE + """
, rules AS (SELECT ticker, date, list_sort(list_distinct(list(rule))) AS rules FROM screens GROUP BY ticker, date),
cand AS (SELECT k.ticker, k.date, k.p_surge FROM risk_kept k JOIN rules r USING (ticker, date)),
sel AS (
  SELECT ticker, date, CAST(row_number() OVER (PARTITION BY date ORDER BY p_surge DESC NULLS LAST, ticker) AS INTEGER) AS rank
  FROM cand QUALIFY rank <= 10
),
aft AS (
  SELECT ticker, d AS date, arg_max(close, ts) FILTER (WHERE close IS NOT NULL) AS session_close,
         min(low) AS low_after, max(high) AS high_after
  FROM adjusted WHERE t >= TIME '10:00:00' AND t <= TIME '16:00:00'
  GROUP BY ticker, d
)
SELECT k.ticker, k.date, s.rank, k.p_surge, su.price_cutoff, a.session_close,
       CASE WHEN su.price_cutoff > 0 THEN (a.session_close / su.price_cutoff - 1) * 100 END AS ret_close,
       CASE WHEN su.price_cutoff > 0 THEN (a.low_after / su.price_cutoff - 1) * 100 END AS max_drawdown,
       CASE WHEN su.price_cutoff > 0 THEN (a.high_after / su.price_cutoff - 1) * 100 END AS max_runup
FROM risk_kept k
LEFT JOIN sel s ON s.ticker = k.ticker AND s.date = k.date
LEFT JOIN surge su ON su.ticker = k.ticker AND su.date = k.date
LEFT JOIN aft a ON a.ticker = k.ticker AND a.date = k.date
"""

THRESHOLD_SWEEP_SQL = SIGNALS_CTE + """
, grid AS (SELECT s AS surge, m AS multiple FROM (VALUES (3.0), (5.0), (7.0), (10.0)) a(s), (VALUES (1.5), (2.0), (3.0), (5.0)) b(m)),
sig AS (
  SELECT g.surge, g.multiple,
         CASE WHEN s.price_cutoff > 0 THEN (d.close / s.price_cutoff - 1) * 100 END AS ret
  FROM grid g JOIN surge s ON s.p_surge > g.surge JOIN rel r ON r.ticker = s.ticker AND r.date = s.date AND r.v_rel > g.multiple
  LEFT JOIN daily_adj d ON d.ticker = s.ticker AND d.date = s.date
)
SELECT g.surge, g.multiple, count(sig.surge) AS signals, count(*) FILTER (WHERE sig.ret > 0) AS hits,
       count(*) FILTER (WHERE sig.ret > 0) * 1.0 / NULLIF(count(sig.surge), 0) AS hit_rate,
       avg(sig.ret) AS mean_return
FROM grid g LEFT JOIN sig ON sig.surge = g.surge AND sig.multiple = g.multiple
GROUP BY g.surge, g.multiple
"""

THRESHOLD_SEARCH_SQL = SIGNALS_CTE + """
, grid AS (SELECT CAST(s AS DOUBLE) AS surge, 1.0 + 0.5 * k AS multiple FROM range(1, 16) a(s), range(0, 19) b(k)),
obs AS (
  SELECT s.date, s.p_surge, r.v_rel, CASE WHEN s.price_cutoff > 0 THEN (d.close / s.price_cutoff - 1) * 100 END AS ret
  FROM surge s LEFT JOIN rel r USING (ticker, date) LEFT JOIN daily_adj d USING (ticker, date)
),
dts AS (SELECT date, percent_rank() OVER (ORDER BY date) AS pr FROM (SELECT DISTINCT date FROM obs WHERE date IS NOT NULL)),
lab AS (SELECT o.*, CASE WHEN t.pr >= 0.75 THEN 'test' ELSE 'train' END AS period FROM obs o JOIN dts t USING (date)),
passed AS (SELECT g.surge, g.multiple, l.period, l.ret FROM grid g JOIN lab l ON l.p_surge > g.surge AND l.v_rel > g.multiple),
m AS (
  SELECT g.surge, g.multiple,
         count(p.period) FILTER (WHERE p.period = 'train') AS train_signals,
         count(*) FILTER (WHERE p.period = 'train' AND p.ret > 0) AS train_hits,
         avg(p.ret) FILTER (WHERE p.period = 'train') AS train_mean_return,
         count(p.period) FILTER (WHERE p.period = 'test') AS test_signals,
         count(*) FILTER (WHERE p.period = 'test' AND p.ret > 0) AS test_hits,
         avg(p.ret) FILTER (WHERE p.period = 'test') AS test_mean_return
  FROM grid g LEFT JOIN passed p ON p.surge = g.surge AND p.multiple = g.multiple
  GROUP BY g.surge, g.multiple
),
r AS (
  SELECT *, train_hits * 1.0 / NULLIF(train_signals, 0) AS train_hit_rate, test_hits * 1.0 / NULLIF(test_signals, 0) AS test_hit_rate,
         train_signals >= 5 AND train_mean_return IS NOT NULL AS eligible
  FROM m
),
o AS (
  SELECT *, row_number() OVER (ORDER BY CASE WHEN eligible THEN 0 ELSE 1 END, round(train_mean_return, 9) DESC NULLS LAST,
                                        round(train_hit_rate, 9) DESC NULLS LAST, surge, multiple) AS rn
  FROM r
)
SELECT surge, multiple, train_signals, train_hit_rate, train_mean_return, test_signals, test_hit_rate, test_mean_return,
       CASE WHEN eligible THEN CAST(rn AS INTEGER) END AS rank, eligible AND rn = 1 AS best
FROM o
"""

ENTRY_EXIT_SWEEP_SQL = SIGNALS_CTE + """
, basic AS (SELECT ticker, date FROM screens WHERE rule = 'basic'),
entries AS (SELECT * FROM (VALUES ('09:45'), ('10:00'), ('10:15'), ('10:30')) e(entry)),
exits AS (SELECT * FROM (VALUES ('15:30'), ('15:45'), ('close')) x(exit)),
px AS (
  SELECT b.ticker, b.date, e.entry, x.exit,
         (SELECT arg_max(a.close, a.ts) FROM adjusted a WHERE a.ticker = b.ticker AND a.d = b.date
            AND a.close IS NOT NULL AND a.t >= TIME '09:30:00' AND a.t < CAST(e.entry || ':00' AS TIME)) AS p_in,
         CASE WHEN x.exit = 'close' THEN (SELECT d.close FROM daily_adj d WHERE d.ticker = b.ticker AND d.date = b.date)
              ELSE (SELECT arg_max(a.close, a.ts) FROM adjusted a WHERE a.ticker = b.ticker AND a.d = b.date
                      AND a.close IS NOT NULL AND a.t >= TIME '09:30:00' AND a.t < TRY_CAST(x.exit || ':00' AS TIME)) END AS p_out
  FROM basic b, entries e, exits x
),
r AS (SELECT entry, exit, CASE WHEN p_in > 0 THEN (p_out / p_in - 1) * 100 END AS ret FROM px)
SELECT e.entry, x.exit, count(r.entry) AS signals, count(r.ret) AS priced, avg(r.ret) AS mean_return,
       count(*) FILTER (WHERE r.ret > 0) * 1.0 / NULLIF(count(r.ret), 0) AS hit_rate
FROM entries e CROSS JOIN exits x LEFT JOIN r ON r.entry = e.entry AND r.exit = x.exit
GROUP BY e.entry, x.exit
"""

SPLIT_VOLUME_CHECK_SQL = SIGNALS_CTE + """
, sd AS (SELECT DISTINCT ticker, date FROM splits),
near AS (
  SELECT sd.ticker, sd.date AS split_date, d.date, d.close, d.volume, d.date > sd.date AS after,
         row_number() OVER (PARTITION BY sd.ticker, sd.date, d.date > sd.date
                            ORDER BY abs(d.date - sd.date)) AS n
  FROM sd JOIN daily_adj d ON d.ticker = sd.ticker AND d.date <> sd.date
)
SELECT ticker, split_date AS date,
       avg(close) FILTER (WHERE NOT after) AS close_before, avg(close) FILTER (WHERE after) AS close_after,
       avg(volume) FILTER (WHERE NOT after) AS volume_before, avg(volume) FILTER (WHERE after) AS volume_after,
       CASE WHEN avg(close) FILTER (WHERE NOT after) > 0
            THEN avg(close) FILTER (WHERE after) / avg(close) FILTER (WHERE NOT after) - 1 END AS price_jump
FROM near WHERE n <= 5 GROUP BY ticker, split_date
HAVING count(*) FILTER (WHERE after) > 0 AND count(*) FILTER (WHERE NOT after) > 0
"""
