"""Studies of stored history: company news and volume above the price.

Queries take ``(spark, root)``; the ``*_SQL`` constants give the same results in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barforge.operators import studies
from barforge.plans.history import DAILY_HISTORY_SQL, daily_history
from barforge.plans.scan import SIGNALS_CTE, Inputs
from barforge.session import materialize
from barforge.sources.tables import read_table


def catalyst_study(spark: SparkSession, root: str) -> DataFrame:
    """How prices move in the five sessions before and after each kind of company news, and beyond the market."""
    daily = materialize(daily_history(spark, root).select("ticker", "date", "close"))
    return studies.catalyst_study(read_table(spark, root, "catalysts"), daily, read_table(spark, root, "trading_days"))


def overhead_resistance(spark: SparkSession, root: str, lookback: int = 252) -> DataFrame:
    """Share of the past year's volume that traded above each morning's price and may sell into a rise."""
    inp = Inputs(spark, root)
    return studies.overhead_resistance(inp.surge(), materialize(inp.daily.select("ticker", "date")), inp.adjusted, lookback)


CATALYST_STUDY_SQL = f"""
WITH hist AS ({DAILY_HISTORY_SQL}),
cal AS (SELECT session_date, row_number() OVER (ORDER BY session_date) AS n FROM (SELECT DISTINCT session_date FROM trading_days)),
moves AS (
  SELECT a.ticker, ca.n, (a.close / b.close - 1) * 100 AS move
  FROM hist a JOIN cal ca ON ca.session_date = a.date JOIN cal cb ON cb.n = ca.n - 1
  JOIN hist b ON b.ticker = a.ticker AND b.date = cb.session_date
  WHERE b.close > 0 AND a.close IS NOT NULL
),
excess AS (SELECT *, move - avg(move) OVER (PARTITION BY n) AS excess FROM moves),
events AS (
  SELECT DISTINCT ticker, COALESCE(NULLIF(lower(trim(kind)), ''), 'unknown') AS kind,
         (SELECT min(n) FROM cal WHERE session_date >= c.date) AS day_0
  FROM catalysts c
)
SELECT e.kind, CAST(o AS INTEGER) AS "offset", count(x.move) AS events, avg(x.move) AS mean_return, avg(x.excess) AS mean_excess
FROM (SELECT *, unnest(range(-5, 6)) AS o FROM events WHERE day_0 IS NOT NULL) e
LEFT JOIN excess x ON x.ticker = e.ticker AND x.n = e.day_0 + e.o
GROUP BY e.kind, o
"""

OVERHEAD_RESISTANCE_SQL = SIGNALS_CTE + """
, days AS (SELECT ticker, date, row_number() OVER (PARTITION BY ticker ORDER BY date) AS n FROM daily_adj),
looked AS (
  SELECT s.ticker, s.date, s.price_cutoff, p.date AS past
  FROM surge s JOIN days d ON d.ticker = s.ticker AND d.date = s.date
  LEFT JOIN days p ON p.ticker = d.ticker AND p.n BETWEEN d.n - 252 AND d.n - 1
)
SELECT l.ticker, l.date, CAST(count(DISTINCT l.past) AS INTEGER) AS sessions, COALESCE(sum(b.volume), 0) AS traded,
       CASE WHEN sum(b.volume) > 0 AND any_value(l.price_cutoff) IS NOT NULL
            THEN COALESCE(sum(b.volume) FILTER (WHERE b.close > l.price_cutoff), 0) / sum(b.volume) END AS overhead_share
FROM looked l LEFT JOIN adjusted b ON b.ticker = l.ticker AND b.d = l.past AND b.close IS NOT NULL AND b.volume > 0
GROUP BY l.ticker, l.date
"""
