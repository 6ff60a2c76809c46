"""Morning momentum signals on split-adjusted bars.

The scanner looks at the first half hour of the regular session (bars whose
start is in [09:30, cutoff) on the exchange clock) and combines it with the
ticker's recent history, company snapshots, quotes and news.  Every signal is
keyed by (ticker, date): windows run per ticker over ticker-days (a few
thousand rows at most) or per ticker-day over minutes (a few hundred), never
over a whole ticker's minutes, so a very active ticker does not concentrate
into one task.  Thresholds are parameters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barforge.functions.columns import (
    REGULAR_END,
    REGULAR_START,
    any_true,
    first_by_time,
    hhmm_seconds,
    last_by_time,
    nan_to_null,
    pct_change,
    relative_spread_pct,
    valid_quote,
)
from barforge.functions.joins import MAX_BROADCAST_ROWS, has_at_most
from barforge.operators.bars import with_exchange_clock

SCREEN_RULES = ("basic", "low_float", "clean")


def ok(c: Column) -> Column:
    """A test where NULL fails."""
    return F.coalesce(c, F.lit(False))


def morning_window(bars: DataFrame, cutoff: str = "10:00") -> DataFrame:
    """Bars whose start lies in [09:30, cutoff) on the exchange clock, with date and seconds of day."""
    clocked = bars if "sod" in bars.columns else with_exchange_clock(bars)
    return clocked.where((F.col("sod") >= REGULAR_START) & (F.col("sod") < hhmm_seconds(cutoff)))


def morning_surge(bars: DataFrame, cutoff: str = "10:00") -> DataFrame:
    """Per ticker-day: open, price at the cutoff, percentage surge, morning volume and high."""
    w = morning_window(bars, cutoff)
    agg = w.groupBy("ticker", "date").agg(
        first_by_time("open").alias("day_open"),
        last_by_time("close").alias("price_cutoff"),
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("morning_volume"),
        F.max("high").alias("morning_high"),
    )
    return agg.select(
        "ticker",
        "date",
        "day_open",
        "price_cutoff",
        pct_change(F.col("price_cutoff"), F.col("day_open")).alias("p_surge"),
        "morning_volume",
        "morning_high",
    )


def relative_volume(surge: DataFrame, sessions: int = 10) -> DataFrame:
    """Morning volume over the mean of the ticker's ``sessions`` previous morning volumes."""
    w = Window.partitionBy("ticker").orderBy("date").rowsBetween(-sessions, -1)
    base = surge.select(
        "ticker",
        "date",
        "morning_volume",
        F.avg("morning_volume").over(w).alias("_avg"),
        F.count(F.lit(1)).over(w).alias("_n"),
    )
    baseline = F.when(F.col("_n") == sessions, F.col("_avg"))
    return base.select(
        "ticker",
        "date",
        "morning_volume",
        baseline.alias("baseline"),
        F.when(baseline != 0, F.col("morning_volume") / baseline).alias("v_rel"),
    )


def gap_up(daily: DataFrame) -> DataFrame:
    """Open relative to the ticker's previous daily close, in percent."""
    w = Window.partitionBy("ticker").orderBy("date")
    prev = F.lag("close").over(w)
    return daily.select("ticker", "date", "open", prev.alias("prev_close")).select(
        "ticker", "date", "prev_close", pct_change(F.col("open"), F.col("prev_close")).alias("gap_pct")
    )


def close_strength(daily: DataFrame) -> DataFrame:
    """Distance of the close below the high, in percent of the high."""
    h, c = F.col("high"), F.col("close")
    return daily.select("ticker", "date", F.when((h > 0) & c.isNotNull(), (h - c) / h * F.lit(100.0)).alias("r_close"))


def retracement(bars: DataFrame, cutoff: str = "10:00") -> DataFrame:
    """Share of the morning gain given back by the cutoff, and whether price fell below the open after the peak.

    Windows run per ticker-day over its morning bars only.
    """
    w = morning_window(bars, cutoff)
    day = Window.partitionBy("ticker", "date")
    o = F.col("open")
    c = F.col("close")
    stage1 = w.select(
        "ticker",
        "date",
        "ts",
        "high",
        "low",
        F.max("high").over(day).alias("morning_high"),
        F.min(F.when(o.isNotNull(), F.struct(F.col("ts").alias("t"), o.alias("v")))).over(day)["v"].alias("day_open"),
        F.max(F.when(c.isNotNull(), F.struct(F.col("ts").alias("t"), c.alias("v")))).over(day)["v"].alias("price_cutoff"),
    )
    stage2 = stage1.withColumn(
        "peak_ts", F.min(F.when(F.col("high") == F.col("morning_high"), F.col("ts"))).over(day)
    )
    below = ok((F.col("ts") > F.col("peak_ts")) & (F.col("low") < F.col("day_open")))
    agg = stage2.groupBy("ticker", "date").agg(
        F.max("morning_high").alias("morning_high"),
        F.max("day_open").alias("day_open"),
        F.max("price_cutoff").alias("price_cutoff"),
        F.max(below).alias("below_open"),
    )
    gain = F.col("morning_high") - F.col("day_open")
    retrace = F.when(gain > 0, (F.col("morning_high") - F.col("price_cutoff")) / gain * F.lit(100.0))
    return agg.select("ticker", "date", retrace.alias("retrace_pct"), F.coalesce("below_open", F.lit(False)).alias("below_open"))


def morning_features(bars: DataFrame, cutoff: str = "10:00") -> DataFrame:
    """Surge and retracement columns of every ticker-day from one pass over its morning bars.

    Equal to :func:`morning_surge` joined with :func:`retracement`, but the
    morning bars are shuffled once on (ticker, date): the two whole-day
    windows (high, open, then the time of the peak) and the final
    aggregation share that partitioning, so no second exchange is planned.
    """
    w = morning_window(bars, cutoff)
    day = Window.partitionBy("ticker", "date")
    o = F.col("open")
    stage1 = w.select(
        "ticker",
        "date",
        "ts",
        "open",
        "high",
        "low",
        "close",
        "volume",
        F.max("high").over(day).alias("_high"),
        F.min(F.when(o.isNotNull(), F.struct(F.col("ts").alias("t"), o.alias("v")))).over(day)["v"].alias("_open"),
    )
    stage2 = stage1.withColumn("_peak", F.min(F.when(F.col("high") == F.col("_high"), F.col("ts"))).over(day))
    below = ok((F.col("ts") > F.col("_peak")) & (F.col("low") < F.col("_open")))
    agg = stage2.groupBy("ticker", "date").agg(
        first_by_time("open").alias("day_open"),
        last_by_time("close").alias("price_cutoff"),
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("morning_volume"),
        F.max("high").alias("morning_high"),
        F.max(below).alias("below_open"),
    )
    gain = F.col("morning_high") - F.col("day_open")
    retrace = F.when(gain > 0, (F.col("morning_high") - F.col("price_cutoff")) / gain * F.lit(100.0))
    return agg.select(
        "ticker",
        "date",
        "day_open",
        "price_cutoff",
        pct_change(F.col("price_cutoff"), F.col("day_open")).alias("p_surge"),
        "morning_volume",
        "morning_high",
        retrace.alias("retrace_pct"),
        F.coalesce("below_open", F.lit(False)).alias("below_open"),
    )


def day_outcomes(bars: DataFrame, days: DataFrame, cutoff: str = "10:00", session_end: int = REGULAR_END) -> DataFrame:
    """Per (ticker, date) of ``days``: what happened after the cutoff, up to the session end (inclusive).

    ``session_close`` is the close of the latest bar in [cutoff, end] with a
    close; ``low_after`` and ``high_after`` are the extremes over those bars.
    The bars are semi-joined to the candidate days on (ticker, date), the key
    clean bars are already partitioned by, so only the candidate side moves
    (or adaptive execution broadcasts it when it measures small).
    """
    clocked = bars if "sod" in bars.columns else with_exchange_clock(bars)
    after = clocked.where((F.col("sod") >= hhmm_seconds(cutoff)) & (F.col("sod") <= session_end))
    picked = after.join(days.select("ticker", "date"), ["ticker", "date"], "left_semi")
    return picked.groupBy("ticker", "date").agg(
        last_by_time("close").alias("session_close"),
        F.min("low").alias("low_after"),
        F.max("high").alias("high_after"),
    )


def technical_context(daily: DataFrame, short: int = 50, long: int = 200, lookback: int = 252) -> DataFrame:
    """Moving averages of close, a breakout flag and a new-high flag per daily bar."""
    order = Window.partitionBy("ticker").orderBy("date")

    def ma(n: int) -> Column:
        frame = order.rowsBetween(-(n - 1), 0)
        return F.when(F.count("close").over(frame) == n, F.avg("close").over(frame))

    prior = order.rowsBetween(-lookback, -1)
    base = daily.select(
        "ticker",
        "date",
        "close",
        ma(short).alias("ma_short"),
        ma(long).alias("ma_long"),
        F.max("high").over(prior).alias("_prior_high"),
        F.count(F.lit(1)).over(prior).alias("_prior_rows"),
    )
    prev_close = F.lag("close").over(order)
    prev_ma = F.lag("ma_short").over(order)
    inputs = [prev_close, prev_ma, F.col("close"), F.col("ma_short")]
    all_set = F.lit(True)
    for x in inputs:
        all_set = all_set & x.isNotNull()
    breakout = F.when(all_set, (prev_close <= prev_ma) & (F.col("close") > F.col("ma_short")))
    new_high = F.when(F.col("_prior_rows") > 0, F.col("close") > F.col("_prior_high"))
    return base.select("ticker", "date", "ma_short", "ma_long", breakout.alias("breakout"), new_high.alias("new_high"))


def latest_snapshot(rows: DataFrame, fundamentals: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Attach to each (ticker, date) row the ticker's fundamentals snapshot with the latest as_of <= date.

    Every snapshot holds until the ticker's next one, so each row matches one
    at most, however often snapshots are taken.  The snapshot table is
    broadcast when its size is checked to be small, and shuffled on ticker
    otherwise.
    """
    f = fundamentals.select(
        F.col("ticker").alias("f_ticker"),
        "as_of",
        nan_to_null("f_size").alias("f_size"),
        nan_to_null("m_cap").alias("m_cap"),
        F.lower(F.trim("sector")).alias("sector"),
        nan_to_null("short_interest").alias("short_interest"),
    )
    values = ("f_size", "m_cap", "sector", "short_interest")
    one = f.groupBy("f_ticker", "as_of").agg(F.max(F.struct(*values)).alias("s"))
    next_one = F.lead("as_of").over(Window.partitionBy("f_ticker").orderBy("as_of"))
    held = one.select("f_ticker", "as_of", next_one.alias("valid_to"), "s.*")
    side = F.broadcast(held) if has_at_most(fundamentals, max_broadcast_rows) else held
    holds = (F.col("as_of") <= F.col("date")) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("date")))
    return rows.join(side, (F.col("ticker") == F.col("f_ticker")) & holds, "left").select(*rows.columns, *values)


def stock_profile_filter(
    surge: DataFrame,
    fundamentals: DataFrame,
    max_float: float = 50.0,
    max_cap: float = 3.0,
    min_price: float = 1.0,
    max_price: float = 20.0,
    sectors=("technology", "biotechnology"),
) -> DataFrame:
    """Morning rows whose latest company snapshot shows small float and cap, a low price and a favoured sector."""
    j = latest_snapshot(surge, fundamentals)
    keep = (
        ok(F.col("f_size") < max_float)
        & ok(F.col("m_cap") < max_cap)
        & ok((F.col("price_cutoff") >= min_price) & (F.col("price_cutoff") <= max_price))
        & ok(F.col("sector").isin(list(sectors)))
    )
    return j.where(keep).select("ticker", "date", "p_surge", "f_size", "m_cap", "sector", "short_interest")


def screen_features(surge: DataFrame, rel: DataFrame, retr: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Morning rows with v_rel, below_open, retrace_pct, the latest snapshot and r_cut."""
    j = (
        surge.join(rel.select("ticker", "date", "v_rel"), ["ticker", "date"], "left")
        .join(retr, ["ticker", "date"], "left")
    )
    j = latest_snapshot(j, fundamentals)
    r_cut = F.try_divide((F.col("morning_high") - F.col("price_cutoff")) * F.lit(100.0), F.col("morning_high"))
    return j.withColumn("r_cut", r_cut)


def screen_flags(features: DataFrame, surge_basic: float = 5.0, rel_low: float = 2.0, rel_high: float = 10.0,
                 surge_float: float = 3.0, max_float: float = 20.0, max_retreat: float = 5.0,
                 surge_clean: float = 5.0, max_cap: float = 2.0) -> DataFrame:
    """Add one boolean column per momentum rule (NULL inputs fail)."""
    p, v = F.col("p_surge"), F.col("v_rel")
    return features.withColumns(
        {
            "basic": ok((p > surge_basic) & (v > rel_low) & (v < rel_high)),
            "low_float": ok((p > surge_float) & (F.col("f_size") < max_float) & (F.col("r_cut") < max_retreat)),
            "clean": ok((p > surge_clean) & (F.col("below_open") == F.lit(False)) & (F.col("m_cap") < max_cap)),
        }
    )


def momentum_screens(features: DataFrame, **thresholds) -> DataFrame:
    """One row per (ticker, date, rule) that holds."""
    flagged = screen_flags(features, **thresholds)
    rules = F.array(*[F.when(F.col(r), F.lit(r)) for r in SCREEN_RULES])
    return (
        flagged.select("ticker", "date", "p_surge", F.explode(F.array_compact(rules)).alias("rule"))
        .select("ticker", "date", "rule", "p_surge")
    )


def staged_funnel(
    surge: DataFrame,
    rel: DataFrame,
    retr: DataFrame,
    gaps: DataFrame,
    min_gap: float = 3.0,
    min_surge: float = 5.0,
    min_volume: float = 1_000_000.0,
    min_price: float = 1.0,
    max_rel: float = 2.0,
    max_retrace: float = 50.0,
) -> DataFrame:
    """Stage 1: strong morning on volume; stage 2: gains held with limited retracement."""
    j = (
        surge.join(rel.select("ticker", "date", "v_rel"), ["ticker", "date"], "left")
        .join(retr.select("ticker", "date", "retrace_pct"), ["ticker", "date"], "left")
        .join(gaps.select("ticker", "date", "gap_pct"), ["ticker", "date"], "left")
    )
    stage1 = (
        any_true(F.col("gap_pct") > min_gap, F.col("p_surge") > min_surge)
        & ok(F.col("morning_volume") > min_volume)
        & ok(F.col("price_cutoff") > min_price)
        & ok(F.col("v_rel") <= max_rel)
    )
    stage2 = ok(F.col("price_cutoff") >= F.col("day_open")) & ok(F.col("retrace_pct") < max_retrace)
    return j.where(stage1).select("ticker", "date", F.when(stage2, 2).otherwise(1).cast("int").alias("stage"))


def risk_filters(
    surge: DataFrame,
    rel: DataFrame,
    quotes: DataFrame,
    catalysts: DataFrame,
    max_spread_pct: float = 2.0,
    max_rel: float = 10.0,
    news_rel: float = 5.0,
    min_price: float = 1.0,
    min_volume: float = 100_000.0,
) -> DataFrame:
    """Drop morning rows that are illiquid, overheated without news, penny-priced or thinly traded.

    Quotes and news are reduced to one row per ticker-day before the join, so
    every join is an equi-join on (ticker, date).
    """
    q = quotes.select("ticker", "date", nan_to_null("bid").alias("bid"), nan_to_null("ask").alias("ask"))
    spread = q.groupBy("ticker", "date").agg(
        F.max(valid_quote() & ok(relative_spread_pct() < max_spread_pct)).alias("spread_ok")
    )
    news_days = (
        catalysts.select("ticker", F.explode(F.array(F.col("date"), F.date_add("date", 1))).alias("date"))
        .distinct()
        .withColumn("news", F.lit(True))
    )
    j = (
        surge.join(rel.select("ticker", "date", "v_rel"), ["ticker", "date"], "left")
        .join(spread, ["ticker", "date"], "left")
        .join(news_days, ["ticker", "date"], "left")
        .withColumn("news", F.coalesce("news", F.lit(False)))
    )
    v = F.col("v_rel")
    keep = (
        ok(F.col("spread_ok"))
        & ok(v < max_rel)
        & (ok(v <= news_rel) | F.col("news"))
        & ok(F.col("price_cutoff") >= min_price)
        & ok(F.col("morning_volume") >= min_volume)
    )
    return j.where(keep).select("ticker", "date", "p_surge", "v_rel", "news")


def daily_selection(risk: DataFrame, screens: DataFrame, k: int = 10) -> DataFrame:
    """Per date, the top ``k`` risk-filtered, screened ticker-days by morning surge, with the rules that hold."""
    rules = screens.groupBy("ticker", "date").agg(F.array_sort(F.collect_set("rule")).alias("rules"))
    cand = risk.select("ticker", "date", "p_surge").join(rules, ["ticker", "date"], "inner")
    w = Window.partitionBy("date").orderBy(F.col("p_surge").desc_nulls_last(), F.col("ticker"))
    return (
        cand.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("ticker", "date", "rank", "p_surge", "rules")
    )


def forward_return(entry: Column, exit_: Column) -> Column:
    """(exit / entry - 1) x 100, NULL when a price is NULL or entry <= 0."""
    return pct_change(exit_, entry)


def threshold_sweep(surge: DataFrame, rel: DataFrame, daily: DataFrame, surges=(3.0, 5.0, 7.0, 10.0),
                    multiples=(1.5, 2.0, 3.0, 5.0)) -> DataFrame:
    """Signal counts, hit rates and mean returns to the close for each (surge, multiple) grid point.

    Each morning row is expanded, with ``filter`` over an array of the grid
    points, into the points it passes, so no row-by-grid join is formed.
    Every grid point appears in the output, with zero signals if none pass.
    """
    points = [(float(s), float(m)) for s in surges for m in multiples]
    arr = F.array(*[F.struct(F.lit(s).alias("surge"), F.lit(m).alias("multiple")) for s, m in points])
    rows = surge.join(rel.select("ticker", "date", "v_rel"), ["ticker", "date"], "left").join(
        daily.select("ticker", "date", F.col("close").alias("exit")), ["ticker", "date"], "left"
    )
    passed = rows.select(
        forward_return(F.col("price_cutoff"), F.col("exit")).alias("ret"),
        F.explode(F.filter(arr, lambda g: ok((F.col("p_surge") > g["surge"]) & (F.col("v_rel") > g["multiple"])))).alias("g"),
    )
    grid = surge.sparkSession.createDataFrame(points, "surge double, multiple double")
    return score_signals(passed.select("g.*", "ret"), grid)


def score_signals(passed: DataFrame, grid: DataFrame) -> DataFrame:
    """Signals, hits, hit rate and mean return for every point of a small parameter ``grid``.

    ``passed`` has one row for each signal and grid point: the grid's columns and ``ret``.
    """
    per = passed.groupBy(*grid.columns).agg(
        F.count(F.lit(1)).alias("signals"),
        F.count_if(F.col("ret") > 0).alias("hits"),
        F.avg("ret").alias("mean_return"),
    )
    out = F.broadcast(grid).join(per, grid.columns, "left")
    return out.select(
        *grid.columns,
        F.coalesce("signals", F.lit(0)).cast("bigint").alias("signals"),
        F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
        F.try_divide(F.col("hits").cast("double"), F.col("signals").cast("double")).alias("hit_rate"),
        "mean_return",
    )


def prices_at(bars: DataFrame, days: DataFrame, times) -> DataFrame:
    """Per (ticker, date) of ``days``: the last non-NULL close among bars starting in [09:30, t), for each t."""
    clocked = bars if "sod" in bars.columns else with_exchange_clock(bars)
    picked = clocked.join(days.select("ticker", "date").distinct(), ["ticker", "date"], "left_semi")
    c = F.col("close")
    aggs = []
    for t in times:
        cond = (F.col("sod") >= REGULAR_START) & (F.col("sod") < hhmm_seconds(t)) & c.isNotNull()
        aggs.append(F.max(F.when(cond, F.struct(F.col("ts").alias("t"), c.alias("v"))))["v"].alias(f"px_{t.replace(':', '')}"))
    return picked.groupBy("ticker", "date").agg(*aggs)


def entry_exit_sweep(
    signals: DataFrame,
    bars: DataFrame,
    daily: DataFrame,
    entries=("09:45", "10:00", "10:15", "10:30"),
    exits=("15:30", "15:45", "close"),
) -> DataFrame:
    """Mean return of signal days for each (entry time, exit time) pair, every pair reported."""
    times = sorted({*entries, *[e for e in exits if e != "close"]})
    px = prices_at(bars, signals, times)
    rows = signals.select("ticker", "date").join(px, ["ticker", "date"], "left").join(
        daily.select("ticker", "date", F.col("close").alias("px_close")), ["ticker", "date"], "left"
    )

    def col_for(t: str) -> Column:
        return F.col("px_close") if t == "close" else F.col(f"px_{t.replace(':', '')}")

    combos = F.array(
        *[
            F.struct(F.lit(e).alias("entry"), F.lit(x).alias("exit"), forward_return(col_for(e), col_for(x)).alias("ret"))
            for e in entries
            for x in exits
        ]
    )
    per = (
        rows.select(F.explode(combos).alias("c"))
        .groupBy(F.col("c.entry").alias("entry"), F.col("c.exit").alias("exit"))
        .agg(
            F.count(F.lit(1)).alias("signals"),
            F.count("c.ret").alias("priced"),
            F.avg("c.ret").alias("mean_return"),
            F.count_if(F.col("c.ret") > 0).alias("_hits"),
        )
    )
    pairs = signals.sparkSession.createDataFrame([(e, x) for e in entries for x in exits], "entry string, exit string")
    out = F.broadcast(pairs).join(per, ["entry", "exit"], "left")
    return out.select(
        "entry",
        "exit",
        F.coalesce("signals", F.lit(0)).cast("bigint").alias("signals"),
        F.coalesce("priced", F.lit(0)).cast("bigint").alias("priced"),
        "mean_return",
        F.try_divide(F.col("_hits").cast("double"), F.col("priced").cast("double")).alias("hit_rate"),
    )


def split_continuity(daily: DataFrame, factors: DataFrame, sessions: int = 5, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Per split date: mean adjusted close and volume of the ``sessions`` daily rows before and after it.

    A correct back-adjustment leaves no jump across the split, so
    ``price_jump`` (close after / close before - 1) stays near 0.  Splits need
    rows on both sides; the split day itself is excluded.
    """
    s = factors.select(F.col("ticker").alias("s_ticker"), F.col("change_dt").alias("split_date"))
    side = F.broadcast(s) if has_at_most(factors, max_broadcast_rows) else s
    j = daily.join(side, (F.col("ticker") == F.col("s_ticker")) & (F.col("date") != F.col("split_date")), "inner")
    j = j.withColumn("after", F.col("date") > F.col("split_date"))
    nearest = Window.partitionBy("ticker", "split_date", "after").orderBy(F.abs(F.datediff("date", "split_date")))
    near = j.withColumn("_n", F.row_number().over(nearest)).where(F.col("_n") <= sessions)
    before, after = ~F.col("after"), F.col("after")
    agg = near.groupBy("ticker", F.col("split_date").alias("date")).agg(
        F.avg(F.when(before, F.col("close"))).alias("close_before"),
        F.avg(F.when(after, F.col("close"))).alias("close_after"),
        F.avg(F.when(before, F.col("volume"))).alias("volume_before"),
        F.avg(F.when(after, F.col("volume"))).alias("volume_after"),
        F.count_if(before).alias("_nb"),
        F.count_if(after).alias("_na"),
    )
    jump = F.when(F.col("close_before") > 0, F.col("close_after") / F.col("close_before") - F.lit(1.0))
    return agg.where((F.col("_nb") > 0) & (F.col("_na") > 0)).select(
        "ticker", "date", "close_before", "close_after", "volume_before", "volume_after", jump.alias("price_jump")
    )


def mornings_known_then(raw_bars: DataFrame, adjusted_bars: DataFrame, cutoff: str = "10:00") -> DataFrame:
    """Per ticker-day morning features as a scan on that day would see them.

    On day d no split after d is known, so d's own bars carry factor 1: price
    levels, volumes and the surge come from the bars only rounded.  The
    relative volume is a ratio of the day's volume to earlier days' volumes,
    in which any split factor common to both cancels, so it can be taken from
    volumes adjusted with every split.  Together these give, for every date
    at once, what a scan run at that date's cutoff computes.
    """
    feats = morning_features(raw_bars, cutoff)
    adj = morning_surge(adjusted_bars, cutoff).select("ticker", "date", F.col("morning_volume").alias("adj_volume"))
    return feats.join(adj, ["ticker", "date"], "left")


def selection_from_mornings(mornings: DataFrame, fundamentals: DataFrame, quotes: DataFrame, catalysts: DataFrame,
                            k: int = 10) -> DataFrame:
    """Daily selection from per ticker-day morning features (see :func:`mornings_known_then`) with their ``v_rel``."""
    surge = mornings.select("ticker", "date", "day_open", "price_cutoff", "p_surge", "morning_volume", "morning_high")
    rel = mornings.select("ticker", "date", "v_rel")
    retr = mornings.select("ticker", "date", "retrace_pct", "below_open")
    screens = momentum_screens(screen_features(surge, rel, retr, fundamentals))
    risk = risk_filters(surge, rel, quotes, catalysts)
    return daily_selection(risk, screens, k)


def _grid_index(value: Column, thresholds) -> Column:
    """How many of the ascending ``thresholds`` lie strictly below ``value`` (0 when NULL)."""
    return sum((ok(value > F.lit(float(t))).cast("int") for t in thresholds), F.lit(0))


def holdout_periods(rows: DataFrame, holdout_fraction: float = 0.25) -> DataFrame:
    """(date, period): the latest ``holdout_fraction`` of the distinct dates of ``rows`` is 'test', the rest 'train'.

    A date is held out when its percent rank among the distinct dates is at
    least 1 - ``holdout_fraction``.  The window runs over one row per distinct
    date, a table bounded by the calendar, not by the number of rows.
    """
    dates = rows.select("date").where(F.col("date").isNotNull()).distinct()
    ordered = dates.withColumn("_pr", F.percent_rank().over(Window.orderBy("date")))
    cut = 1.0 - float(holdout_fraction)
    return ordered.select("date", F.when(F.col("_pr") >= F.lit(cut), "test").otherwise("train").alias("period"))


def threshold_search(
    surge: DataFrame,
    rel: DataFrame,
    daily: DataFrame,
    surges=tuple(float(s) for s in range(1, 16)),
    multiples=tuple(1.0 + 0.5 * k for k in range(19)),
    holdout_fraction: float = 0.25,
    min_signals: int = 5,
) -> DataFrame:
    """Score every (surge, relative-volume) threshold pair on history and pick the best one.

    A ticker-day signals at (s, m) when ``p_surge > s`` and ``v_rel > m``; its
    outcome is the return from the cutoff price to the day's close.  The
    latest ``holdout_fraction`` of dates is held out: pairs are ranked on the
    earlier dates (mean return, then hit rate, among pairs with at least
    ``min_signals`` signals) and the held-out columns show how the choice
    does on later dates it was not chosen on.

    The search never joins rows with grid points.  Each ticker-day falls into
    one cell (date, i, j), where i and j count the thresholds it clears; the
    cell table is bounded by dates x grid size whatever the row count.  The
    counts at (s_i, m_j) are then suffix sums over cells with larger indexes,
    taken with two running windows over the dense grid.
    """
    spark = surge.sparkSession
    surges, multiples = sorted(float(s) for s in surges), sorted(float(m) for m in multiples)
    rows = surge.join(rel.select("ticker", "date", "v_rel"), ["ticker", "date"], "left").join(
        daily.select("ticker", "date", F.col("close").alias("exit")), ["ticker", "date"], "left"
    )
    scored = rows.select(
        "date",
        _grid_index(F.col("p_surge"), surges).alias("i"),
        _grid_index(F.col("v_rel"), multiples).alias("j"),
        forward_return(F.col("price_cutoff"), F.col("exit")).alias("ret"),
    )
    cells = (
        scored.where((F.col("i") > 0) & (F.col("j") > 0))
        .groupBy("date", "i", "j")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("ret") > 0).alias("hits"),
            F.count("ret").alias("priced"),
            F.coalesce(F.sum("ret"), F.lit(0.0)).alias("ret_sum"),
        )
    )
    periods = holdout_periods(rows, holdout_fraction)
    per_cell = (
        cells.join(F.broadcast(periods), "date")
        .groupBy("period", "i", "j")
        .agg(*[F.sum(c).alias(c) for c in ("n", "hits", "priced", "ret_sum")])
    )
    dense = spark.createDataFrame(
        [(p, i, j) for p in ("train", "test") for i in range(1, len(surges) + 1) for j in range(1, len(multiples) + 1)],
        "period string, i int, j int",
    )
    # per_cell has at most one row per dense grid point, so its broadcast size is bounded by the grid
    filled = dense.join(F.broadcast(per_cell), ["period", "i", "j"], "left").na.fill(0, ["n", "hits", "priced", "ret_sum"])
    by_j = Window.partitionBy("period", "i").orderBy(F.col("j").desc()).rowsBetween(Window.unboundedPreceding, 0)
    by_i = Window.partitionBy("period", "j").orderBy(F.col("i").desc()).rowsBetween(Window.unboundedPreceding, 0)
    measures = ("n", "hits", "priced", "ret_sum")
    suffix = filled.select("period", "i", "j", *[F.sum(c).over(by_j).alias(c) for c in measures])
    suffix = suffix.select("period", "i", "j", *[F.sum(c).over(by_i).alias(c) for c in measures])

    def side(p: str, c: str) -> Column:
        return F.sum(F.when(F.col("period") == p, F.col(c)))

    wide = suffix.groupBy("i", "j").agg(
        *[side(p, c).alias(f"{p}_{c}") for p in ("train", "test") for c in measures]
    )
    surge_of = F.element_at(F.array(*[F.lit(s) for s in surges]), F.col("i"))
    multiple_of = F.element_at(F.array(*[F.lit(m) for m in multiples]), F.col("j"))
    out = wide.select(
        surge_of.alias("surge"),
        multiple_of.alias("multiple"),
        *[
            expr
            for p in ("train", "test")
            for expr in (
                F.col(f"{p}_n").cast("bigint").alias(f"{p}_signals"),
                F.try_divide(F.col(f"{p}_hits").cast("double"), F.col(f"{p}_n").cast("double")).alias(f"{p}_hit_rate"),
                F.try_divide(F.col(f"{p}_ret_sum"), F.col(f"{p}_priced").cast("double")).alias(f"{p}_mean_return"),
            )
        ],
    )
    eligible = (F.col("train_signals") >= min_signals) & F.col("train_mean_return").isNotNull()
    # means are compared at 1e-9 so that equal signal sets summed in another order tie exactly
    order = Window.orderBy(
        (~eligible).cast("int"),
        F.round("train_mean_return", 9).desc_nulls_last(),
        F.round("train_hit_rate", 9).desc_nulls_last(),
        "surge",
        "multiple",
    )
    ranked = out.withColumn("_r", F.row_number().over(order))
    return ranked.select(
        "surge",
        "multiple",
        "train_signals",
        "train_hit_rate",
        "train_mean_return",
        "test_signals",
        "test_hit_rate",
        "test_mean_return",
        F.when(eligible, F.col("_r")).cast("int").alias("rank"),
        (eligible & (F.col("_r") == 1)).alias("best"),
    )
