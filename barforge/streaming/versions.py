"""Keep every version of each daily bar as minute files land.

A study of a past day can then use the bars that were known on that day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.functions.columns import OHLCV_COLUMNS
from barforge.operators.bars import daily_ohlcv
from barforge.sinks.growing import GrowingTable
from barforge.streaming.arriving import history_table, month_of, rows_of_days, start_stream, to_history, touched_days

VERSION_SCHEMA = (
    "ticker string, date date, known_from timestamp, known_to timestamp, open double, high double, low double, "
    "close double, volume double, month string"
)
VERSION_COLUMNS = ("ticker", "date", "known_from", "known_to", *OHLCV_COLUMNS)


def version_table(spark: SparkSession, path: str) -> GrowingTable:
    """All versions of all daily bars; a batch replaces those of the ticker-days it touches."""
    return GrowingTable(spark, path, VERSION_SCHEMA, "month", ("ticker", "date"))


def kept_rows(rows: DataFrame) -> DataFrame:
    """Rows that were a minute's first in file order at some time, with the time from and to which they were.

    A minute's row changes when a file lands that comes earlier in file order.  In the order of landing, then
    of files, such a row comes before every row so far; copies and other rows that landed with it do not.
    """
    place, minute = "struct(seq_file, seq_row)", "partition by ticker, date, ts order by landed_at"
    order = f"{minute}, seq_file, seq_row, {', '.join(OHLCV_COLUMNS)}"
    earlier = F.expr(f"min({place}) over ({order} rows between unbounded preceding and 1 preceding)")
    first = rows.withColumn("_earlier", earlier).where(f"_earlier is null or {place} < _earlier")
    until = F.expr(f"lead(landed_at) over ({minute})")
    return first.select("ticker", "date", "ts", F.col("landed_at").alias("since"), until.alias("until"), *OHLCV_COLUMNS)


def bar_versions(rows: DataFrame) -> DataFrame:
    """Each version of the daily bars of some ticker-days, from all history rows of these days.

    A version begins when landing files change which rows count.  It holds the daily bar of the
    rows that count from then on, also if the prices stay equal.  All steps go by ticker and date first, so
    the rows are shuffled and sorted once.
    """
    starts = F.expr("collect_set(since) over (partition by ticker, date)")
    lasting = F.filter("starts", lambda s: (s >= F.col("since")) & (F.col("until").isNull() | (s < F.col("until"))))
    known = kept_rows(rows).withColumn("starts", starts).withColumn("known_from", F.explode(lasting))
    to = F.expr("lead(known_from) over (partition by ticker, date order by known_from)")
    return daily_ohlcv(known, by=("known_from",)).withColumn("known_to", to).select(*VERSION_COLUMNS)


def known_at(versions: DataFrame, moment) -> DataFrame:
    """The daily bars as they were known at a moment, a timestamp or column."""
    at = F.lit(moment)
    return versions.where((F.col("known_from") <= at) & (F.col("known_to").isNull() | (F.col("known_to") > at)))


def version_batch(spark: SparkSession, raw: DataFrame, batch_id: int, history_path: str, versions_path: str) -> int:
    """Process one micro-batch of raw rows; returns the number of ticker-days whose versions were worked out."""
    history = history_table(spark, history_path)
    history.add(to_history(raw), batch_id)
    days = touched_days(history.rows_of_batch(batch_id))
    versions = bar_versions(rows_of_days(history, days)).withColumn("month", month_of())
    version_table(spark, versions_path).add(versions, batch_id)
    return days.count()


def start_versions(spark: SparkSession, landing_path: str, history_path: str, versions_path: str, checkpoint_path: str,
                   max_files_per_trigger: int = 1, available_now: bool = True):
    """Start keeping versions of the daily bars of Parquet files arriving in ``landing_path``."""

    def run(batch: DataFrame, number: int) -> None:
        version_batch(spark, batch, number, history_path, versions_path)

    return start_stream(spark, landing_path, checkpoint_path, run, max_files_per_trigger, available_now)


def read_versions(spark: SparkSession, versions_path: str) -> DataFrame:
    """All versions so far; also while files land."""
    return version_table(spark, versions_path).read().select(*VERSION_COLUMNS)
