"""The one-pass morning table equals its separate parts, and session outcomes handle odd days."""

from __future__ import annotations

import datetime as dt

import pytest

from barforge.operators import signals as sig
from barforge.plans import scan
from tests.compare import assert_same_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_one_pass_equals_surge_and_retracement(spark, folder, request):
    inp = scan.Inputs(spark, request.getfixturevalue(folder))
    both = sig.morning_surge(inp.adjusted).join(sig.retracement(inp.adjusted), ["ticker", "date"], "left")
    assert_same_rows(spark_rows(sig.morning_features(inp.adjusted)), spark_rows(both.select(
        "ticker", "date", "day_open", "price_cutoff", "p_surge", "morning_volume", "morning_high", "retrace_pct",
        "below_open")))


def test_day_outcomes_on_odd_days(spark):
    day = dt.date(2024, 3, 4)

    def at(hh, mm):
        # New York is UTC-5 on this date
        return dt.datetime(2024, 3, 4, hh + 5, mm)

    # made-up bars: AAA ends on a bar with no close; BBB has no bar after the cutoff; CCC trades at 16:00 sharp
    rows = [
        ("AAA", at(9, 45), 10.0, 10.0, 10.0, 10.0, 1.0),
        ("AAA", at(10, 0), 11.0, 12.0, 9.0, 11.5, 1.0),
        ("AAA", at(15, 59), 11.0, 11.0, 8.5, None, 1.0),
        ("AAA", at(16, 30), 20.0, 30.0, 1.0, 20.0, 1.0),
        ("BBB", at(9, 40), 5.0, 5.0, 5.0, 5.0, 1.0),
        ("CCC", at(10, 30), 7.0, 7.5, 6.5, 7.0, 1.0),
        ("CCC", at(16, 0), 7.0, 7.2, 6.9, 7.1, 1.0),
    ]
    bars = spark.createDataFrame(rows, "ticker string, ts timestamp, open double, high double, low double, "
                                       "close double, volume double")
    days = spark.createDataFrame([(t, day) for t in ("AAA", "BBB", "CCC")], "ticker string, date date")
    got = {r.ticker: (r.session_close, r.low_after, r.high_after) for r in sig.day_outcomes(bars, days).collect()}
    assert got == {"AAA": (11.5, 8.5, 12.0), "CCC": (7.1, 6.5, 7.5)}
