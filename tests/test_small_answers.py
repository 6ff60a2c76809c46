"""Queries that are often empty on real data, on small made-up tables with known answers."""

from __future__ import annotations

import datetime as dt

import pytest

from barforge.operators import quality, signals
from barforge.operators.splits import attach_split_factor, split_factors

DAY = dt.date(2024, 3, 12)
SURGE = (
    "ticker string, date date, day_open double, price_cutoff double, p_surge double, morning_volume double, morning_high double"
)


def names(df):
    return sorted(r[0] for r in df.select("ticker").collect())


def test_missing_sessions_and_short_lives(spark):
    sessions = spark.createDataFrame([(dt.date(2024, 3, d), False) for d in (11, 12, 13, 14)], "session_date date, early_close boolean")
    daily = spark.createDataFrame(
        [("AAA", dt.date(2024, 3, 11), 1.0), ("AAA", dt.date(2024, 3, 14), 1.0), ("BBB", dt.date(2024, 1, 2), 1.0), ("BBB", dt.date(2024, 3, 11), 1.0)],
        "ticker string, date date, close double",
    ).selectExpr("ticker", "date", "close AS open", "close AS high", "close AS low", "close", "1d AS volume")
    want = [dt.date(2024, 3, 12), dt.date(2024, 3, 13)]
    assert sorted(r.date for r in quality.missing_trading_days(daily, sessions, "2024-12-31").collect()) == want
    assert [r.date for r in quality.first_missing_dates(daily, sessions, "2024-12-31", k=1).collect()] == want[:1]
    assert [(r.ticker, r.days_active) for r in quality.short_lived_tickers(daily).collect()] == [("AAA", 3)]


def test_audit_sample_repeats_and_has_no_ticker_twice(spark):
    tickers = spark.createDataFrame([(f"T{i % 40}",) for i in range(200)] + [(None,)], "ticker string")
    first = names(quality.audit_sample(tickers, 10))
    assert len(set(first)) == 10 and first == names(quality.audit_sample(tickers.repartition(7), 10))
    assert len(names(quality.audit_sample(tickers, 100))) == 40


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000])
def test_each_row_takes_the_snapshot_then_in_force(spark, max_broadcast_rows):
    snapshots = spark.createDataFrame(
        [("AAA", dt.date(2024, 1, 1), 10.0), ("AAA", dt.date(2024, 3, 12), 20.0), ("AAA", dt.date(2024, 3, 12), 20.0), ("AAA", dt.date(2024, 3, 13), 30.0)],
        "ticker string, as_of date, f_size double",
    ).selectExpr("*", "1d AS m_cap", "' Technology' AS sector", "0d AS short_interest")
    days = spark.createDataFrame([(t, dt.date(2024, m, d)) for t, m, d in (("AAA", 3, 11), ("AAA", 3, 12), ("AAA", 4, 1), ("BBB", 3, 12))] + [("AAA", dt.date(2023, 1, 1))], "ticker string, date date")
    got = signals.latest_snapshot(days, snapshots, max_broadcast_rows).orderBy("ticker", "date").collect()
    assert [r.f_size for r in got] == [None, 10.0, 20.0, 30.0, None]


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000])
def test_factor_of_the_next_split_with_and_without_broadcast(spark, max_broadcast_rows):
    splits = spark.createDataFrame([("AAA", DAY, 0.5), ("AAA", dt.date(2024, 3, 20), 0.25)], "ticker string, date date, split_step double")
    bars = spark.createDataFrame([("AAA", dt.date(2024, 3, d)) for d in (11, 12, 19, 20)] + [("BBB", DAY)], "ticker string, date date")
    got = attach_split_factor(bars, split_factors(splits), max_broadcast_rows).orderBy("ticker", "date").collect()
    assert [r.post_factor for r in got] == [0.125, 0.25, 0.25, 1.0, 1.0]


def test_profile_funnel_and_selection(spark):
    surge = spark.createDataFrame(
        [("AAA", DAY, 10.0, 11.0, 10.0, 2e6, 11.5), ("BBB", DAY, 10.0, 12.0, 20.0, 2e6, 12.0), ("CCC", DAY, 30.0, 33.0, 10.0, 2e6, 36.0)], SURGE
    )
    company = "ticker string, as_of date, f_size double, m_cap double, sector string, short_interest double"
    profiles = spark.createDataFrame([(t, DAY, f, 1.0, " Technology ", 0.1) for t, f in (("AAA", 10.0), ("BBB", 60.0), ("CCC", 10.0))], company)
    assert names(signals.stock_profile_filter(surge, profiles)) == ["AAA"]

    rel = spark.createDataFrame([(t, DAY, 1.5) for t in ("AAA", "BBB", "CCC")], "ticker string, date date, v_rel double")
    retr = spark.createDataFrame([("AAA", DAY, 33.0), ("BBB", DAY, 0.0), ("CCC", DAY, 50.0)], "ticker string, date date, retrace_pct double")
    gaps = spark.createDataFrame([("AAA", DAY, None)], "ticker string, date date, gap_pct double")
    stages = {r.ticker: r.stage for r in signals.staged_funnel(surge, rel, retr, gaps).collect()}
    assert stages == {"AAA": 2, "BBB": 2, "CCC": 1}

    rules = [("AAA", "clean"), ("AAA", "basic"), ("BBB", "basic"), ("CCC", "basic")]
    screens = spark.createDataFrame([(t, DAY, r, 0.0) for t, r in rules], "ticker string, date date, rule string, p_surge double")
    picks = signals.daily_selection(surge, screens, k=2).orderBy("rank").collect()
    assert [(r.ticker, r.rank, r.rules) for r in picks] == [("BBB", 1, ["basic"]), ("AAA", 2, ["basic", "clean"])]
