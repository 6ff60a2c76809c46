"""Hand-written adjustment and rollup cases with known answers."""

from __future__ import annotations

import datetime as dt

from barforge.operators import bars as bar_ops
from barforge.operators import splits as split_ops
from barforge.plans.adjust import adjust_minute_bars
from barforge.sources.minute import scan_minute_bars

RAW_SCHEMA = (
    "src_file string, src_row int, landed_at timestamp, ticker string, ts timestamp, "
    "open double, high double, low double, close double, volume double, year int"
)
SPLIT_SCHEMA = "ticker string, execution_date string, split_to double, split_from double"

LANDED = dt.datetime(2024, 4, 1)


def utc(*a):
    return dt.datetime(*a)


def raw_row(seq, ticker, ts, o, h, l, c, v, year=2024):
    return (f"ticker={ticker}/year={year}/part-00000.parquet", seq, LANDED, ticker, ts, o, h, l, c, v, year)


GOLDEN_BARS = [
    raw_row(1, "AAA", utc(2024, 3, 8, 14, 31), 808.0, 824.0, 800.0, 816.0, 200.0),
    raw_row(2, "AAA", utc(2024, 3, 8, 14, 30), 800.0, 816.0, 792.0, 808.0, 100.0),
    raw_row(3, "AAA", utc(2024, 3, 8, 14, 30), 999.0, 999.0, 999.0, 999.0, 999.0),
    raw_row(4, "AAA", utc(2024, 3, 9, 0, 30), 816.0, 832.0, 816.0, 824.0, 50.0),
    raw_row(5, "AAA", utc(2024, 3, 11, 13, 30), 400.0, 408.0, 396.0, 404.0, 400.0),
    raw_row(6, "AAA", utc(2024, 3, 13, 13, 30), 100.0, 102.0, 99.0, 101.0, 1600.0),
    raw_row(7, "BBB", utc(2024, 3, 11, 13, 30), 1.0, 1.2, 0.9, 1.1, 1005.0),
    raw_row(8, "CCC", utc(2024, 3, 11, 13, 30), 80.0, 80.0, 80.0, 80.0, 10.0),
    raw_row(9, "DDD", utc(2025, 1, 1, 0, 30), None, 11.0, 9.0, 10.0, None, 2025),
    raw_row(10, "DDD", utc(2025, 1, 1, 0, 31), 10.0, 12.0, 10.0, None, None, 2025),
    raw_row(11, "DDD", None, 1.0, 1.0, 1.0, 1.0, 1.0, 2025),
]

GOLDEN_SPLITS = [
    ("AAA", "2024-03-11", 2.0, 1.0),
    ("AAA", "2024-03-13", 4.0, 1.0),
    ("BBB", "2024-03-12", 1.0, 10.0),
    ("CCC", "2024-03-12", 2.0, 1.0),
    ("CCC", "2024-03-12", 4.0, 1.0),
    ("DDD", "2025-06-02", 0.0, 1.0),
]

EXPECTED_DAILY = {
    ("AAA", dt.date(2024, 3, 8)): (100.0, 104.0, 99.0, 103.0, 2800.0),
    ("AAA", dt.date(2024, 3, 11)): (100.0, 102.0, 99.0, 101.0, 1600.0),
    ("AAA", dt.date(2024, 3, 13)): (100.0, 102.0, 99.0, 101.0, 1600.0),
    ("BBB", dt.date(2024, 3, 11)): (10.0, 12.0, 9.0, 11.0, 100.5),
    ("CCC", dt.date(2024, 3, 11)): (10.0, 10.0, 10.0, 10.0, 80.0),
    ("DDD", dt.date(2024, 12, 31)): (10.0, 12.0, 9.0, 10.0, 0.0),
}


def golden_daily(spark):
    raw = spark.createDataFrame(GOLDEN_BARS, RAW_SCHEMA)
    splits = split_ops.clean_splits(spark.createDataFrame(GOLDEN_SPLITS, SPLIT_SCHEMA))
    bars = bar_ops.dedup_first_in_file_order(scan_minute_bars(raw))
    return bar_ops.daily_ohlcv(adjust_minute_bars(bars, splits))


def test_golden_daily_bars(spark):
    rows = {(r["ticker"], r["date"]): r for r in golden_daily(spark).collect()}
    assert set(rows) == set(EXPECTED_DAILY)
    for key, want in EXPECTED_DAILY.items():
        r = rows[key]
        got = (r["open"], r["high"], r["low"], r["close"], r["volume"])
        assert got == want, (key, got, want)
        assert r["year"] == key[1].year


def test_golden_factors(spark):
    splits = split_ops.clean_splits(spark.createDataFrame(GOLDEN_SPLITS, SPLIT_SCHEMA))
    f = {(r["ticker"], r["change_dt"]): (r["post_factor"], r["valid_from"]) for r in split_ops.split_factors(splits).collect()}
    assert f == {
        ("AAA", dt.date(2024, 3, 11)): (0.125, None),
        ("AAA", dt.date(2024, 3, 13)): (0.25, dt.date(2024, 3, 11)),
        ("BBB", dt.date(2024, 3, 12)): (10.0, None),
        ("CCC", dt.date(2024, 3, 12)): (0.125, None),
    }


def test_empty_splits_give_no_factors(spark):
    empty = spark.createDataFrame([], SPLIT_SCHEMA)
    assert split_ops.split_factors(split_ops.clean_splits(empty)).count() == 0


def test_split_cleaning_rules(spark):
    rows = [
        ("aaa", " 2024-01-02 ", 2.0, 1.0),
        ("AAA", "2024-01-03T00:00:00", 3.0, 2.0),
        ("AAA", "2024-01-04T09:30:00", 2.0, 1.0),
        ("AAA", "n/a", 2.0, 1.0),
        ("AAA", None, 2.0, 1.0),
        ("AAA", "2024-02-30", 2.0, 1.0),
        ("AAA", "2024-01-05", -1.0, 1.0),
        ("AAA", "2024-01-06", 1.0, 0.0),
        ("AAA", "2024-01-07", None, 1.0),
    ]
    # Upper-case column names and the ex_date alias resolve too.
    raw = spark.createDataFrame(rows, "TICKER string, Ex_Date string, Split_To double, SPLIT_FROM double")
    got = sorted((r["ticker"], r["date"], r["split_step"]) for r in split_ops.clean_splits(raw).collect())
    assert got == [("AAA", dt.date(2024, 1, 3), 1.0 / 1.5), ("aaa", dt.date(2024, 1, 2), 0.5)]


def test_missing_split_column_is_an_error(spark):
    import pytest

    raw = spark.createDataFrame([("A", 2.0)], "ticker string, split_to double")
    with pytest.raises(ValueError):
        split_ops.normalize_split_schema(raw)


def test_without_splits_prices_are_only_rounded(spark):
    raw = spark.createDataFrame([raw_row(1, "ZZZ", utc(2024, 5, 1, 14, 0), 1.23456789, 2.0000005, 0.1234565, 1.5, 7.0)], RAW_SCHEMA)
    splits = split_ops.clean_splits(spark.createDataFrame([], SPLIT_SCHEMA))
    r = adjust_minute_bars(bar_ops.dedup_first_in_file_order(scan_minute_bars(raw)), splits).first()
    assert (r["open"], r["high"], r["low"], r["close"], r["volume"]) == (1.234568, 2.0, 0.123456, 1.5, 7.0)
