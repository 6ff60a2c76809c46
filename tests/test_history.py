"""Daily history, restated bars and announced splits on small made-up tables with known answers."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from barforge.operators import splits as split_ops
from barforge.operators.backtest import selection_backtest, surge_onsets
from barforge.plans import adjust, history
from barforge.sinks import parquet as sink
from barforge.streaming.arriving import RAW_MINUTE_SCHEMA

SPLITS = "ticker string, execution_date string, split_to double, split_from double"
DAILY = "ticker string, date date, open double, high double, low double, close double, volume double"


def raw_bar(ticker, day, close, volume=100.0, hour=15, minute=0):
    ts = dt.datetime(2024, 3, day, hour, minute)
    path = f"ticker={ticker}/year=2024/part-00000.parquet"
    return path, day * 10_000 + hour * 60 + minute, ts, ticker, ts, close, close, close, close, volume, 2024


def test_restatement_changes_only_tickers_with_added_splits(spark, scratch):
    raw = spark.createDataFrame([raw_bar(t, d, 40.0) for t in ("AAA", "BBB") for d in (11, 12, 14)], RAW_MINUTE_SCHEMA)
    table = spark.createDataFrame([("BBB", "2024-03-12", 2.0, 1.0)], SPLITS)
    feed = spark.createDataFrame([("BBB", "2024-03-12", 2.0, 1.0), ("AAA", "2024-03-14", 4.0, 1.0)], SPLITS)
    old = split_ops.clean_splits(table)
    new = split_ops.expand_copies(split_ops.merge_split_sources(old, split_ops.clean_splits(feed)))

    days = history.restated_days(adjust.bar_ops.daily_ohlcv(adjust.minute_src.scan_minute_bars(raw)), old, new)
    got = {(r.ticker, r.date.day): (r.factor_before, r.factor_after, r.close_after, r.volume_after) for r in days.collect()}
    assert got == {("AAA", 11): (1.0, 0.25, 10.0, 400.0), ("AAA", 12): (1.0, 0.25, 10.0, 400.0)}

    minutes, daily = os.path.join(scratch, "minutes"), os.path.join(scratch, "daily")
    adjust.run_adjusted_minute_bars(spark, raw, table, minutes, version="v1", override_guard=True)
    adjust.run_adjusted_daily_bars(spark, minutes, daily, version="v1")
    history.run_restatement(spark, raw, old, new, minutes, daily, "v2")

    def closes(root, version=None):
        stored = sink.read_snapshot(spark, root, version)
        return sorted((r.ticker, r.close) for r in stored.select("ticker", "close").collect())

    before = [("AAA", 40.0)] * 3 + [("BBB", 20.0), ("BBB", 40.0), ("BBB", 40.0)]
    after = [("AAA", 10.0), ("AAA", 10.0), ("AAA", 40.0), ("BBB", 20.0), ("BBB", 40.0), ("BBB", 40.0)]
    for root in (minutes, daily):
        assert closes(root, "v1") == before
        assert closes(root) == after
    assert history.restated_days(adjust.bar_ops.daily_ohlcv(adjust.minute_src.scan_minute_bars(raw)), new, new).isEmpty()


@pytest.mark.parametrize(
    "rows,fault",
    [
        ([(10.0, 11.0, 9.0, 10.0, 5.0)], None),
        ([(10.0, 11.0, 9.0, 10.0, 5.0)] * 2, None),
        ([(10.0, 11.0, 9.0, 10.0, 5.0), (10.0, 11.0, 9.0, 10.5, 5.0)], "contradicting rows"),
        ([(10.0, 11.0, 9.0, float("nan"), 5.0)], "missing value"),
        ([(0.0, 11.0, 0.0, 10.0, 5.0)], "price not above zero"),
        ([(10.0, 9.0, 11.0, 10.0, 5.0)], "inconsistent prices"),
        ([(10.0, 11.0, 9.0, 10.0, -5.0)], "negative volume"),
    ],
)
def test_vendor_days_are_rejected_with_a_reason(spark, rows, fault):
    day = dt.date(2024, 3, 12)
    sessions = spark.createDataFrame([(day, False)], "session_date date, early_close boolean")
    bars = spark.createDataFrame([("AAA", day, *r) for r in rows] + [("AAA", dt.date(2024, 3, 10), *rows[0])], DAILY)
    judged = history.judged_vendor_days(bars, sessions).collect()
    assert {r.fault for r in judged if r.date == day} == {fault}
    assert {r.fault for r in judged if r.date != day} == {"not a session"}


def test_announcements_hold_until_the_next_one_counts(spark):
    day = dt.date(2024, 6, 3)
    # made-up notices; New York is four hours behind UTC on these dates
    notices = spark.createDataFrame(
        [
            (1, 7, "AAA", dt.datetime(2024, 5, 1, 13, 59), "Announced", day, 2.0, 1.0),
            (2, 7, "AAA", dt.datetime(2024, 5, 6, 14, 0), " amended", day, 3.0, 1.0),
            (3, 7, "AAA", dt.datetime(2024, 5, 6, 15, 0), "amended", day, 4.0, 1.0),
            (4, 7, "AAA", dt.datetime(2024, 5, 20, 12, 0), "CANCELLED ", None, None, None),
            (5, 8, "BBB", dt.datetime(2024, 6, 4, 12, 0), "announced", day, float("nan"), 1.0),
        ],
        "notice_id bigint, split_id bigint, ticker string, announced_at timestamp, status string, "
        "execution_date date, split_to double, split_from double",
    )
    got = sorted((r.known_from, r.known_to, r.split_to, r.lead_days) for r in split_ops.split_announcements(notices).collect())
    assert got == [
        (dt.date(2024, 5, 1), dt.date(2024, 5, 7), 2.0, 33),
        (dt.date(2024, 5, 7), dt.date(2024, 5, 20), 4.0, 27),
    ]


def test_backtest_compounds_sessions_with_picks(spark):
    surge_rows, bars, picks = [], [], []
    for day, (picked, other) in {11: (110.0, 100.0), 12: (80.0, 100.0), 13: (150.0, 90.0)}.items():
        date = dt.date(2024, 3, day)
        for ticker, close in (("AAA", picked), ("BBB", other)):
            surge_rows.append((ticker, date, 100.0))
            bars.append((ticker, date, dt.datetime(2024, 3, day, 19, 0), 15 * 3600, close, close, close))
        if day != 13:
            picks.append(("AAA", date))
    got = selection_backtest(
        spark.createDataFrame(picks, "ticker string, date date"),
        spark.createDataFrame(surge_rows, "ticker string, date date, price_cutoff double"),
        spark.createDataFrame(bars, "ticker string, date date, ts timestamp, sod int, low double, high double, close double"),
    ).orderBy("date").collect()
    assert [r.picks for r in got] == [1, 1]
    for field, want in {"day_return": [10, -20], "market_return": [5, -10], "growth": [1.1, 0.88], "drawdown": [0, -20]}.items():
        assert [r[field] for r in got] == pytest.approx(want)


def test_onset_is_the_first_bar_with_gain_and_pace(spark):
    rows = []
    for day in range(1, 12):
        for minute in range(3):
            ts = dt.datetime(2024, 3, day, 15, minute)
            last = day == 11
            close = (100.0, 110.0, 120.0)[minute] if last else 100.0
            volume = (10.0, 10.0, 130.0)[minute] if last else 10.0
            rows.append(("AAA", ts.date(), ts, 36_000 + 60 * minute, 100.0, close, volume))
    bars = spark.createDataFrame(rows, "ticker string, date date, ts timestamp, sod int, open double, close double, volume double")
    got = surge_onsets(bars).collect()
    assert [(r.ts, round(r.gain, 9), r.pace) for r in got] == [(dt.datetime(2024, 3, 11, 15, 2), 20.0, 5.0)]
    assert surge_onsets(bars.where("date > '2024-03-01'")).isEmpty()
