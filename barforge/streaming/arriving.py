"""What the streaming jobs share: the history of all rows that have arrived, kept by day."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.functions.columns import exchange_date
from barforge.session import materialize
from barforge.sinks.growing import GrowingTable
from barforge.sources.minute import scan_minute_bars

RAW_MINUTE_SCHEMA = (
    "src_file string, src_row int, landed_at timestamp, ticker string, ts timestamp, open double, high double, "
    "low double, close double, volume double, year int"
)
HISTORY_SCHEMA = (
    "ticker string, ts timestamp, open double, high double, low double, close double, volume double, year int, "
    "seq_file string, seq_row int, landed_at timestamp, date date, month string"
)


def month_of(date: str | Column = "date") -> Column:
    return F.date_format(date, "yyyy-MM")


def history_table(spark: SparkSession, path: str) -> GrowingTable:
    """Every canonical row that has arrived, in folders by the month of its exchange date."""
    return GrowingTable(spark, path, HISTORY_SCHEMA, "month")


def to_history(raw: DataFrame) -> DataFrame:
    """Canonical rows of raw ones, with exchange date and month."""
    bars = scan_minute_bars(raw, keep=("landed_at",)).withColumn("date", exchange_date("ts"))
    return bars.withColumn("month", month_of())


def touched_days(rows: DataFrame) -> DataFrame:
    """The distinct (ticker, date) of some bars, worked out once.

    For a batch, pass its rows as the history holds them: only two columns are read, and no path is parsed again.
    """
    return materialize(rows.select("ticker", "date").distinct())


def months_of(days: DataFrame) -> list[str]:
    """The months of some dates: a list that the calendar bounds."""
    return [r["month"] for r in days.select(month_of().alias("month")).distinct().collect()]


def rows_of_days(table: GrowingTable, days: DataFrame) -> DataFrame:
    """Rows of a table kept by month for the given (ticker, date); other months are not opened."""
    return table.read(months_of(days)).join(days, ["ticker", "date"], "left_semi")


def start_stream(spark: SparkSession, landing_path: str, checkpoint_path: str, run: Callable[[DataFrame, int], object],
                 max_files_per_trigger: int = 1, available_now: bool = True):
    """Call ``run(rows, batch number)`` for the raw files that land, oldest first.

    With ``available_now`` the query processes what has landed and stops.
    """
    stream = (
        spark.readStream.schema(RAW_MINUTE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .parquet(landing_path)
    )

    def on_batch(batch: DataFrame, number: int) -> None:
        run(batch, number)

    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
