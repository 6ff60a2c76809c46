"""Studies of price history: moves around company news, and volume traded above the current price."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barforge.functions.columns import pct_change


def session_numbers(sessions: DataFrame) -> DataFrame:
    """Trading dates with their number in time order, a table that the calendar bounds."""
    dates = sessions.select(F.col("session_date").alias("date")).distinct()
    return dates.withColumn("session", F.row_number().over(Window.orderBy("date")))


def session_returns(daily: DataFrame, numbered: DataFrame) -> DataFrame:
    """Each ticker's move from one session to the next, in percent, and its excess over the mean of all tickers.

    A move exists only if the ticker has a close on both sessions and the earlier one is above zero.
    """
    closes = daily.select("ticker", "date", "close").join(F.broadcast(numbered), "date").select("ticker", "session", "close")
    before = closes.select("ticker", (F.col("session") + 1).alias("session"), F.col("close").alias("before"))
    moves = closes.join(before, ["ticker", "session"]).select("ticker", "session", pct_change(F.col("close"), F.col("before")).alias("move"))
    moves = moves.where("move is not null")
    # One row for each session, so the market's mean is small however many tickers there are.
    market = moves.groupBy("session").agg(F.avg("move").alias("market"))
    return moves.join(F.broadcast(market), "session").select("ticker", "session", "move", (F.col("move") - F.col("market")).alias("excess"))


def catalyst_events(catalysts: DataFrame, numbered: DataFrame) -> DataFrame:
    """Distinct (ticker, kind, session): news counts from the first session on or after its date."""
    kind = F.lower(F.trim("kind"))
    kind = F.when(kind.isNull() | (kind == ""), "unknown").otherwise(kind)
    next_date = F.first("trading", ignorenulls=True).over(Window.orderBy("date").rowsBetween(Window.currentRow, Window.unboundedFollowing))
    trading = numbered.select("date", "session", F.struct("date", "session").alias("trading"))
    days = catalysts.select("date").distinct().join(trading, "date", "full").withColumn("day_0", next_date["session"])
    news = catalysts.select("ticker", kind.alias("kind"), "date").join(F.broadcast(days.select("date", "day_0")), "date")
    return news.where("day_0 is not null").select("ticker", "kind", "day_0").distinct()


def catalyst_study(catalysts: DataFrame, daily: DataFrame, sessions: DataFrame, reach: int = 5) -> DataFrame:
    """Mean move and mean excess over the market in the sessions around each kind of company news.

    One row for each kind and offset of up to ``reach`` sessions before and after; ``events``
    counts those whose ticker has a move on that session.
    """
    numbered = session_numbers(sessions)
    around = F.explode(F.sequence(F.lit(-reach), F.lit(reach)))
    days = catalyst_events(catalysts, numbered).withColumn("offset", around)
    days = days.withColumn("session", F.col("day_0") + F.col("offset"))
    met = days.join(session_returns(daily, numbered), ["ticker", "session"], "left")
    return met.groupBy("kind", "offset").agg(
        F.count("move").alias("events"), F.avg("move").alias("mean_return"), F.avg("excess").alias("mean_excess")
    )


def volume_above(mornings: pa.Table, levels: pa.Table, lookback: int) -> pa.Table:
    """For each morning, the volume of the ``lookback`` days before it, and the part at closes above its price.

    Levels are sorted by day and close, so running sums give both for any day and price.
    """
    day, close, volume = (levels[c].to_numpy() for c in ("past_day", "past_close", "past_volume"))
    days, prices = np.unique(day), np.unique(close)
    width = len(prices) + 1
    place = np.searchsorted(days, day) * width + np.searchsorted(prices, close)
    order = np.argsort(place, kind="stable")
    place, upto = place[order], np.append(0.0, np.cumsum(volume[order]))

    own_day, price = mornings["day"].to_numpy(), mornings["price_cutoff"].to_numpy(zero_copy_only=False).astype(float)
    first, last = np.searchsorted(days, own_day - lookback), np.searchsorted(days, own_day)
    row = np.repeat(np.arange(len(own_day)), last - first)
    past = np.arange(len(row)) - np.repeat(np.cumsum(last - first) - last, last - first)
    from_, to = np.searchsorted(place, past * width), upto[np.searchsorted(place, (past + 1) * width)]
    over = np.searchsorted(place, past * width + np.searchsorted(prices, price[row], "right"))
    sums = [np.bincount(row, to - upto[start], len(own_day)).astype(float) for start in (from_, over)]
    return pa.table([mornings["ticker"], mornings["date"], *sums], names=["ticker", "date", "traded", "above"])


def overhead_resistance(surge: DataFrame, daily: DataFrame, bars: DataFrame, lookback: int = 252) -> DataFrame:
    """Per morning, the share of the last ``lookback`` sessions' volume that traded above the price at the cutoff.

    A ticker's days are cut into stretches of ``lookback``.  A morning's past lies in its own stretch and the
    one before it, and each stretch is a group of bounded size.
    """
    numbered = daily.select("ticker", "date", F.row_number().over(Window.partitionBy("ticker").orderBy("date")).cast("long").alias("day"))
    mornings = surge.select("ticker", "date", "price_cutoff").join(numbered, ["ticker", "date"])
    levels = bars.where("close is not null and volume > 0").groupBy("ticker", "date", "close").agg(F.sum("volume").alias("volume"))
    stretch = F.floor(F.col("day") / lookback)
    past = levels.join(numbered, ["ticker", "date"]).select(
        *[F.col(c).alias(f"past_{c}") for c in ("ticker", "day", "close", "volume")], stretch.alias("past_stretch")
    )
    wanted = mornings.select("ticker", F.explode(F.array(stretch, stretch - 1)).alias("stretch"), "date", "day", "price_cutoff")
    met = wanted.groupBy("ticker", "stretch").cogroup(past.groupBy("past_ticker", "past_stretch")).applyInArrow(
        lambda mornings, levels: volume_above(mornings, levels, lookback), "ticker string, date date, traded double, above double"
    )
    found = mornings.join(met.groupBy("ticker", "date").agg(F.sum("traded").alias("traded"), F.sum("above").alias("above")), ["ticker", "date"], "left")
    return found.select(
        "ticker", "date", F.least(F.col("day") - 1, F.lit(lookback)).cast("int").alias("sessions"),
        F.coalesce("traded", F.lit(0.0)).alias("traded"),
        F.when((F.col("traded") > 0) & F.col("price_cutoff").isNotNull(), F.col("above") / F.col("traded")).alias("overhead_share"),
    )
