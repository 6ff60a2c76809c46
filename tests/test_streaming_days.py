"""Late files change only the days that depend on them.  All bars are made up."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from barforge.operators import bars as bar_ops
from barforge.operators import splits as split_ops
from barforge.plans.adjust import DAILY_COLUMNS, adjust_minute_bars
from barforge.sources.minute import scan_minute_bars
from barforge.streaming import  versions
from barforge.streaming.arriving import RAW_MINUTE_SCHEMA, to_history

FIRST = dt.date(2024, 3, 12)
SESSIONS = [FIRST + dt.timedelta(days=d) for d in range(45) if (FIRST + dt.timedelta(days=d)).weekday() < 5][:30]


def bar(file: str, row: int, ticker: str, day: dt.date, minute: int, close: float, volume: float, landed: int):
    ts = dt.datetime.combine(day, dt.time(13, 30)) + dt.timedelta(minutes=minute)
    path = f"ticker={ticker}/year={day.year}/{file}.parquet"
    return path, row, dt.datetime(2025, 1, 1) + dt.timedelta(hours=landed), ticker, ts, 10.0, close, 10.0, close, volume, day.year


@pytest.fixture(scope="module")
def first_files(spark):
    """Thirty sessions of two tickers; every morning gains 7% and trades 200,000 shares, every tenth three times that."""
    rows = []
    for ticker in ("AAA", "BBB"):
        for n, day in enumerate(SESSIONS):
            volume = 300_000.0 if n % 10 == 9 else 100_000.0
            rows += [bar("part-0", 10 * n + m, ticker, day, m, 10.0 + 0.7 * m, volume, 0) for m in range(2)]
            rows.append(bar("part-0", 10 * n + 5, ticker, day, 120, 11.0, 5.0, 0))
    return spark.createDataFrame(rows, RAW_MINUTE_SCHEMA)


def late_file(spark, minute: int = 3, day: dt.date = SESSIONS[12], volume: float = 900_000.0, landed: int = 1):
    return spark.createDataFrame([bar("part-1-fix", 0, "AAA", day, minute, 10.9, volume, landed)], RAW_MINUTE_SCHEMA)


@pytest.fixture(scope="module")
def no_splits(spark):
    return split_ops.clean_splits(spark.createDataFrame([], "ticker string, execution_date string, split_to double, split_from double"))


def side_tables(spark, tickers=("AAA", "BBB")):
    companies = spark.createDataFrame([(t, FIRST, 10.0, 1.0, "technology", 0.1) for t in tickers],
                                      "ticker string, as_of date, f_size double, m_cap double, sector string, short_interest double")
    quotes = spark.createDataFrame([(t, d, 10.0, 10.1) for t in tickers for d in SESSIONS], "ticker string, date date, bid double, ask double")
    news = spark.createDataFrame([(t, d, "earnings", "made up") for t in tickers for d in SESSIONS], "ticker string, date date, kind string, headline string")
    return companies, quotes, news


def test_versions_begin_when_the_kept_rows_change(spark, scratch):
    day, h = SESSIONS[0], lambda n: dt.datetime(2025, 1, 1) + dt.timedelta(hours=n)
    history, kept = os.path.join(scratch, "history"), os.path.join(scratch, "versions")
    batches = [
        [bar("part-5", 0, "AAA", day, 0, 11.0, 5.0, 1), bar("part-5", 0, "AAA", day, 0, 11.0, 5.0, 1)],
        [bar("part-7", 0, "AAA", day, 0, 99.0, 9.0, 2)],  # later in file order: changes nothing
        [bar("part-2", 0, "AAA", day, 0, 12.0, 6.0, 4), bar("part-6", 0, "AAA", day, 5, 13.0, 1.0, 3)],
        [bar("part-1", 0, "AAA", day, 0, 12.0, 6.0, 5), bar("part-9", 0, "BBB", day, 0, 7.0, 1.0, 5)],
    ]
    for number, rows in enumerate(batches):
        versions.version_batch(spark, spark.createDataFrame(rows, RAW_MINUTE_SCHEMA), number, history, kept)
    found = versions.read_versions(spark, kept)
    rows = sorted((r["known_from"], r["known_to"], r["close"], r["volume"]) for r in found.where("ticker = 'AAA'").collect())
    assert rows == [(h(1), h(3), 11.0, 5.0), (h(3), h(4), 13.0, 6.0), (h(4), h(5), 13.0, 7.0), (h(5), None, 13.0, 7.0)]
    assert [r["volume"] for r in versions.known_at(found, h(3)).collect()] == [6.0]


def test_versions_shuffle_the_rows_once(spark, first_files):
    rows = to_history(first_files).repartition("ticker", "date")
    plan = versions.bar_versions(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
