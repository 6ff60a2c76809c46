"""Minute-bar operators: deduplication, exchange clock, sessions and daily rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barforge.functions.columns import (
    AFTERHOURS_END,
    OHLCV_COLUMNS,
    PREMARKET_START,
    REGULAR_END,
    REGULAR_START,
    exchange_date,
    first_by_time,
    last_by_time,
    minute_of_day,
    seconds_of_day,
)
from barforge.session import EXCHANGE_TZ

BAR_COLUMNS = ("ticker", "ts", "open", "high", "low", "close", "volume", "year")


def dedup_first_in_file_order(bars: DataFrame, keep_seq: bool = False) -> DataFrame:
    """One bar per (ticker, ts): the row with the smallest (seq_file, seq_row).

    ``row_number() = 1`` over (ticker, ts) ordered by file order plans as a
    window group limit: a partial limit runs before the shuffle, so repeated
    rows are dropped map-side, and only one sort follows the exchange.  The
    key (ticker, minute) is too fine to be skewed even when one ticker holds a
    large share of the rows.  Rows equal in (seq_file, seq_row) are copies;
    the measures break any remaining tie, so the choice is deterministic.
    """
    order = [F.col("seq_file"), F.col("seq_row"), *[F.col(c).asc_nulls_last() for c in OHLCV_COLUMNS]]
    first = Window.partitionBy("ticker", "ts").orderBy(*order)
    out = bars.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") == 1).drop("_rn")
    keep = ["ticker", "ts", *OHLCV_COLUMNS, "year"] + (["seq_file", "seq_row"] if keep_seq else [])
    return out.select(*keep)


def dedup_by_exchange_day(bars: DataFrame, tz: str = EXCHANGE_TZ, keep_seq: bool = False, day_buckets: int = 16) -> DataFrame:
    """:func:`dedup_first_in_file_order` with one shuffle that the daily rollups build on; keeps ``date``.

    Bars are hash-partitioned by (ticker, exchange date, minute bucket), where
    the bucket is a hash of ``ts`` modulo ``day_buckets``, and deduplicated
    within (ticker, date, bucket, ts): the same grouping as (ticker, ts),
    because date and bucket are functions of ts.  Every (ticker, date,
    bucket) group then sits whole in one partition, so a rollup by (ticker,
    date) moves one partial row per group instead of shuffling the bars again
    (after a plain (ticker, ts) shuffle a ticker-day is spread over many
    partitions and the partial rollup barely shrinks it).  The bucket spreads
    each ticker-day over ``day_buckets`` tasks, so a day flooded with copies
    from many overlapping files does not land in a single task.
    """
    dated = bars.withColumn("date", exchange_date("ts", tz)).withColumn(
        "_bucket", F.pmod(F.xxhash64("ts"), F.lit(int(day_buckets)))
    )
    spread = dated.repartition("ticker", "date", "_bucket")
    order = [F.col("seq_file"), F.col("seq_row"), *[F.col(c).asc_nulls_last() for c in OHLCV_COLUMNS]]
    first = Window.partitionBy("ticker", "date", "_bucket", "ts").orderBy(*order)
    out = spread.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") == 1)
    keep = ["ticker", "ts", *OHLCV_COLUMNS, "year", "date"] + (["seq_file", "seq_row"] if keep_seq else [])
    return out.select(*keep)


def dedup_counts(bars: DataFrame) -> DataFrame:
    """Per ticker: bars kept by :func:`dedup_first_in_file_order` and rows removed."""
    per_minute = bars.groupBy("ticker", "ts").agg(F.count(F.lit(1)).alias("n"))
    return per_minute.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("kept"),
        (F.sum("n") - F.count(F.lit(1))).alias("removed"),
    )


def with_exchange_clock(bars: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Add the exchange ``date``, ``minute_of_day`` and ``sod`` (seconds of day)."""
    # an existing date column is kept, so a partitioning on it survives
    clock = {
        "date": exchange_date("ts", tz),
        "minute_of_day": minute_of_day("ts", tz),
        "sod": seconds_of_day("ts", tz),
    }
    return bars.withColumns({k: v for k, v in clock.items() if k not in bars.columns})


def exchange_date_columns(bars: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """ticker, ts, exchange date, its year and minute of day."""
    return with_exchange_clock(bars, tz).select(
        "ticker", "ts", "date", F.year("date").alias("year"), "minute_of_day"
    )


def regular_hours(bars: DataFrame, start: int = REGULAR_START, end: int = REGULAR_END, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Keep bars with start <= local time of day <= end (both ends included; early closes ignored)."""
    sod = seconds_of_day("ts", tz)
    return bars.where((sod >= start) & (sod <= end))


def session_name(sod: str = "sod") -> F.Column:
    """premarket [04:00, 09:30), regular [09:30, 16:00], afterhours (16:00, 20:00], else overnight."""
    t = F.col(sod)
    return (
        F.when((t >= PREMARKET_START) & (t < REGULAR_START), "premarket")
        .when((t >= REGULAR_START) & (t <= REGULAR_END), "regular")
        .when((t > REGULAR_END) & (t <= AFTERHOURS_END), "afterhours")
        .otherwise("overnight")
    )


def daily_ohlcv(bars: DataFrame, tz: str = EXCHANGE_TZ, by: tuple[str, ...] = ()) -> DataFrame:
    """Full-day bars per ticker and exchange date, over every session.

    open is the earliest non-NULL open and close the latest non-NULL close;
    high/low ignore NULLs; volume sums non-NULL volume and is 0 when there is
    none.  Bars must already be deduplicated, so ``ts`` is unique per ticker.
    The aggregation is partial-then-final, keyed by (ticker, date) and the columns in ``by``.
    """
    dated = bars if "date" in bars.columns else bars.withColumn("date", exchange_date("ts", tz))
    return (
        dated.groupBy("ticker", "date", *by)
        .agg(
            first_by_time("open").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            last_by_time("close").alias("close"),
            F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"),
        )
        .withColumn("year", F.year("date"))
    )


def regular_session_ohlcv(bars: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Regular-hours bars per ticker and date, with minute counts.

    open and close are those of the first and last bar even when NULL; volume
    is NULL when every bar's volume is NULL.
    """
    regular = regular_hours(bars, tz=tz)
    dated = regular if "date" in regular.columns else regular.withColumn("date", exchange_date("ts", tz))
    return dated.groupBy("ticker", "date").agg(
        first_by_time("open", skip_nulls=False).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        last_by_time("close", skip_nulls=False).alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("minute_count"),
    )
