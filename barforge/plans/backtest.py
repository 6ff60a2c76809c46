"""How the morning screens and picks would have done, and when surges begin.

Queries take ``(spark, root)``; the ``*_SQL`` constants give the same results in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barforge.operators import backtest
from barforge.plans.scan import SIGNALS_CTE, Inputs


def combination_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Signals, hit rates and mean returns of thresholds alone, with float limits, or with a breakout."""
    inp = Inputs(spark, root)
    return backtest.combination_sweep(inp.surge(), inp.rel(), inp.daily, inp.fundamentals)


def selection_backtest(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Return, growth and drawdown of buying the daily selection at the cutoff and selling at the close."""
    inp = Inputs(spark, root)
    return backtest.selection_backtest(inp.selection(k=k), inp.surge(), inp.adjusted)


def surge_onsets(spark: SparkSession, root: str) -> DataFrame:
    """The minute at which each ticker's price and volume first run unusually high, at any hour of the session."""
    return backtest.surge_onsets(Inputs(spark, root).adjusted)


COMBINATION_SWEEP_SQL = SIGNALS_CTE + """
, avgs AS (
  SELECT ticker, date, close, high,
         CASE WHEN count(close) OVER s = 50 THEN avg(close) OVER s END AS ma_short,
         CASE WHEN count(close) OVER l = 200 THEN avg(close) OVER l END AS ma_long
  FROM daily_adj
  WINDOW s AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
         l AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)
),
tech AS (
  SELECT s.ticker, s.date,
         coalesce(s.price_cutoff > (SELECT max(h.high) FROM (SELECT high FROM avgs x WHERE x.ticker = s.ticker AND x.date < s.date
                                                             ORDER BY date DESC LIMIT 252) h), false)
         OR coalesce(p.close <= p.ma_short AND s.price_cutoff > p.ma_short, false)
         OR coalesce(p.close <= p.ma_long AND s.price_cutoff > p.ma_long, false) AS met
  FROM surge s ASOF LEFT JOIN avgs p ON p.ticker = s.ticker AND p.date < s.date
),
grid AS (SELECT s AS surge, m AS multiple, r AS rule
         FROM (VALUES (3.0), (5.0), (7.0), (10.0)) a(s), (VALUES (1.5), (2.0), (3.0), (5.0)) b(m),
              (VALUES ('none'), ('float_20'), ('float_50'), ('float_100'), ('technical')) c(r)),
sig AS (
  SELECT g.surge, g.multiple, g.rule, CASE WHEN f.price_cutoff > 0 THEN (d.close / f.price_cutoff - 1) * 100 END AS ret
  FROM grid g JOIN feat f ON f.p_surge > g.surge AND f.v_rel > g.multiple
  JOIN tech t ON t.ticker = f.ticker AND t.date = f.date
  LEFT JOIN daily_adj d ON d.ticker = f.ticker AND d.date = f.date
  WHERE CASE g.rule WHEN 'none' THEN true WHEN 'technical' THEN t.met
             ELSE f.f_size < CAST(regexp_extract(g.rule, '[0-9]+$') AS INTEGER) END
)
SELECT g.surge, g.multiple, g.rule, count(sig.surge) AS signals, count(*) FILTER (WHERE sig.ret > 0) AS hits,
       count(*) FILTER (WHERE sig.ret > 0) * 1.0 / NULLIF(count(sig.surge), 0) AS hit_rate,
       avg(sig.ret) AS mean_return
FROM grid g LEFT JOIN sig ON sig.surge = g.surge AND sig.multiple = g.multiple AND sig.rule = g.rule
GROUP BY g.surge, g.multiple, g.rule
"""

SELECTION_BACKTEST_SQL = SIGNALS_CTE + """
, cand AS (SELECT DISTINCT k.ticker, k.date, k.p_surge FROM risk_kept k JOIN screens USING (ticker, date)),
picked AS (SELECT ticker, date FROM cand
           QUALIFY row_number() OVER (PARTITION BY date ORDER BY p_surge DESC NULLS LAST, ticker) <= 10),
aft AS (
  SELECT ticker, d AS date, arg_max(close, ts) FILTER (WHERE close IS NOT NULL) AS session_close
  FROM adjusted WHERE t >= TIME '10:00:00' AND t <= TIME '16:00:00' GROUP BY ticker, d
),
days AS (
  SELECT s.date, count(p.ticker) AS picks,
         avg((a.session_close / s.price_cutoff - 1) * 100) FILTER (WHERE p.ticker IS NOT NULL) AS day_return,
         avg((a.session_close / s.price_cutoff - 1) * 100) AS market_return
  FROM surge s LEFT JOIN aft a USING (ticker, date) LEFT JOIN picked p USING (ticker, date)
  WHERE s.price_cutoff > 0 GROUP BY s.date HAVING count(p.ticker) > 0
),
grown AS (SELECT *, (SELECT product(1 + coalesce(e.day_return, 0) / 100) FROM days e WHERE e.date <= d.date) AS growth FROM days d)
SELECT date, picks, day_return, market_return, growth,
       (growth / greatest((SELECT max(h.growth) FROM grown h WHERE h.date <= g.date), 1) - 1) * 100 AS drawdown
FROM grown g
"""

SURGE_ONSETS_SQL = SIGNALS_CTE + """
, sess AS (SELECT * FROM adjusted WHERE t >= TIME '09:30:00' AND t <= TIME '16:00:00'),
run AS (
  SELECT ticker, d, ts, t, close, first_value(open IGNORE NULLS) OVER w AS day_open, coalesce(sum(volume) OVER w, 0) AS so_far
  FROM sess WINDOW w AS (PARTITION BY ticker, d ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
gains AS (SELECT *, (close / day_open - 1) * 100 AS gain FROM run WHERE day_open > 0 AND (close / day_open - 1) * 100 > 5),
nth AS (SELECT ticker, d, row_number() OVER (PARTITION BY ticker ORDER BY d) AS n FROM (SELECT DISTINCT ticker, d FROM sess)),
paced AS (
  SELECT g.ticker, g.d AS date, g.ts, g.gain, g.so_far / NULLIF(coalesce(sum(b.volume), 0) / 10, 0) AS pace, coalesce(sum(b.volume), 0) AS past
  FROM gains g JOIN nth o ON o.ticker = g.ticker AND o.d = g.d AND o.n > 10
  JOIN nth p ON p.ticker = g.ticker AND p.n BETWEEN o.n - 10 AND o.n - 1
  LEFT JOIN sess b ON b.ticker = p.ticker AND b.d = p.d AND b.t <= g.t
  GROUP BY g.ticker, g.d, g.ts, g.gain, g.so_far
)
SELECT ticker, date, min(ts) AS ts, arg_min(gain, ts) AS gain, arg_min(pace, ts) AS pace
FROM paced WHERE past > 0 AND pace > 2 AND pace < 10 GROUP BY ticker, date
"""
