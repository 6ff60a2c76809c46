"""Rule combinations, picks and intraday surges measured on history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barforge.functions.columns import REGULAR_END, REGULAR_START, any_true, pct_change
from barforge.operators.signals import day_outcomes, forward_return, latest_snapshot, ok, score_signals, technical_context


def known_before(daily: DataFrame, lookback: int = 252) -> DataFrame:
    """Per daily bar, what the bars before it show: last close and averages, and the highest high of ``lookback`` rows."""
    order = Window.partitionBy("ticker").orderBy("date")
    averages = technical_context(daily).select("ticker", "date", "ma_short", "ma_long")
    return daily.join(averages, ["ticker", "date"]).select(
        "ticker",
        "date",
        *[F.lag(c).over(order).alias(f"last_{c}") for c in ("close", "ma_short", "ma_long")],
        F.max("high").over(order.rowsBetween(-lookback, -1)).alias("highest"),
    )


def crossed(price: Column, last_close: Column, average: Column) -> Column:
    """The last close stood at or below its average and the price is now above it."""
    return (last_close <= average) & (price > average)


def combination_sweep(surge: DataFrame, rel: DataFrame, daily: DataFrame, fundamentals: DataFrame,
                      surges=(3.0, 5.0, 7.0, 10.0), multiples=(1.5, 2.0, 3.0, 5.0), floats=(20, 50, 100)) -> DataFrame:
    """Surge and relative-volume thresholds alone, with a float limit, or with a technical breakout.

    Rules: ``none``, ``float_N`` (free float below N million shares) and ``technical`` (the price at
    the cutoff exceeds the highest high of the last 252 daily bars, or crosses a moving average).
    Each row carries the rules and the threshold pairs that it meets, so no join with the grid is
    needed.  Every combination is reported, also without signals.
    """
    pairs = [(float(s), float(m)) for s in surges for m in multiples]
    rows = (
        latest_snapshot(surge, fundamentals)
        .join(rel.select("ticker", "date", "v_rel"), ["ticker", "date"], "left")
        .join(daily.select("ticker", "date", F.col("close").alias("exit")), ["ticker", "date"], "left")
        .join(known_before(daily), ["ticker", "date"], "left")
    )
    price, close = F.col("price_cutoff"), F.col("last_close")
    technical = any_true(price > F.col("highest"), crossed(price, close, F.col("last_ma_short")),
                         crossed(price, close, F.col("last_ma_long")))
    rules = {"none": F.lit(True), **{f"float_{n}": ok(F.col("f_size") < n) for n in floats}, "technical": technical}
    met = F.array_compact(F.array(*[F.when(holds, F.lit(rule)) for rule, holds in rules.items()]))
    points = F.array(*[F.struct(F.lit(s).alias("surge"), F.lit(m).alias("multiple")) for s, m in pairs])
    reached = F.filter(points, lambda g: ok((F.col("p_surge") > g["surge"]) & (F.col("v_rel") > g["multiple"])))
    passed = (
        rows.select(forward_return(price, F.col("exit")).alias("ret"), met.alias("met"), F.explode(reached).alias("g"))
        .select("g.*", F.explode("met").alias("rule"), "ret")
    )
    grid = surge.sparkSession.createDataFrame([(*p, r) for p in pairs for r in rules], "surge double, multiple double, rule string")
    return score_signals(passed, grid)


def selection_backtest(picks: DataFrame, surge: DataFrame, bars: DataFrame, cutoff: str = "10:00") -> DataFrame:
    """Return of the picks per session, their compound growth and drawdown, beside the average stock.

    Every pick is bought at the cutoff price and sold at the session's last close, in equal parts and
    without costs.  Sessions without picks give no row.  A session whose picks have no later close
    has a NULL return and leaves the growth as it was.  The running product and peak go over one row
    per session, a table that the calendar bounds.
    """
    priced = surge.where("price_cutoff > 0").select("ticker", "date", "price_cutoff")
    moves = priced.join(day_outcomes(bars, priced, cutoff), ["ticker", "date"], "left").join(
        picks.select("ticker", "date", F.lit(True).alias("picked")), ["ticker", "date"], "left"
    )
    move = pct_change(F.col("session_close"), F.col("price_cutoff"))
    days = moves.groupBy("date").agg(
        F.count("picked").alias("picks"),
        F.avg(F.when(F.col("picked"), move)).alias("day_return"),
        F.avg(move).alias("market_return"),
    )
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    step = F.lit(1.0) + F.coalesce("day_return", F.lit(0.0)) / F.lit(100.0)
    grown = days.where("picks > 0").withColumn("growth", F.product(step).over(so_far))
    peak = F.greatest(F.max("growth").over(so_far), F.lit(1.0))
    return grown.withColumn("drawdown", (F.col("growth") / peak - F.lit(1.0)) * F.lit(100.0))


def surge_onsets(bars: DataFrame, min_gain: float = 5.0, min_pace: float = 2.0, max_pace: float = 10.0,
                 sessions: int = 10) -> DataFrame:
    """First regular-session bar of each ticker-day with an unusual gain at an unusual pace of volume.

    ``gain`` is the close over the day's open, in percent.  ``pace`` is the day's volume so far over the
    mean volume up to the same time of day in the ticker's ``sessions`` previous sessions.  Only
    days on which the gain is reached need that comparison, so only the sessions before those are
    matched with them.  ``bars`` are adjusted bars with ``date`` and ``sod``.
    """
    session = bars.where((F.col("sod") >= REGULAR_START) & (F.col("sod") <= REGULAR_END))
    so_far = Window.partitionBy("ticker", "date").orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    day_open = F.first("open", ignorenulls=True).over(so_far)
    risen = session.select(
        "ticker", "date", "ts", "sod",
        pct_change(F.col("close"), day_open).alias("gain"),
        F.coalesce(F.sum("volume").over(so_far), F.lit(0.0)).alias("day_volume"),
    ).where(F.col("gain") > min_gain)
    before = F.collect_list("date").over(Window.partitionBy("ticker").orderBy("date").rowsBetween(-sessions, -1))
    compared = (
        session.select("ticker", "date").distinct().withColumn("before", before)
        .where(F.size("before") == sessions)
        .join(risen.select("ticker", "date").distinct(), ["ticker", "date"], "left_semi")
        .select("ticker", F.col("date").alias("risen_date"), F.explode("before").alias("date"))
    )
    usual = (
        session.select("ticker", "date", "sod", "volume").join(compared, ["ticker", "date"])
        .groupBy("ticker", F.col("risen_date").alias("date"), "sod").agg(F.sum("volume").alias("usual"))
    )
    # One list by time of day: what the earlier sessions traded, and the bars to compare with its running sum.
    both = usual.unionByName(risen, allowMissingColumns=True)
    by_clock = Window.partitionBy("ticker", "date").orderBy("sod").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    mean = F.sum("usual").over(by_clock) / F.lit(float(sessions))
    pace = F.when(mean > 0, F.col("day_volume") / mean)
    fired = both.withColumn("pace", pace).where((F.col("pace") > min_pace) & (F.col("pace") < max_pace) & F.col("ts").isNotNull())
    first = fired.groupBy("ticker", "date").agg(F.min_by(F.struct("ts", "gain", "pace"), "ts").alias("b"))
    return first.select("ticker", "date", "b.*")
