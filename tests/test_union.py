"""Stacking file groups by column name: absent columns, type drift and extra columns."""

from __future__ import annotations

import datetime as dt

from barforge.sources.minute import union_by_name

TYPES = {"ticker": "string", "ts": "timestamp", "close": "double", "volume": "double"}


def test_aligns_by_name_and_widens_types(spark):
    t = dt.datetime(2024, 3, 1, 15, 0)
    a = spark.createDataFrame([("AAA", t, 10.0, 100.0), ("AAA", t, float("nan"), None)],
                              "ticker string, ts timestamp, close double, volume double")
    # columns in another order, volume written as integer, no ticker, one extra column
    b = spark.createDataFrame([(200, t, 11.5, "x")], "volume bigint, ts timestamp, close double, note string")
    # a string volume that does not parse, and the extra column with another type
    c = spark.createDataFrame([("CCC", "oops", 7)], "ticker string, volume string, note int")
    out = union_by_name([a, b, c], TYPES)
    assert out.columns == ["ticker", "ts", "close", "volume", "note"]
    assert dict(out.dtypes) == {"ticker": "string", "ts": "timestamp", "close": "double", "volume": "double",
                                "note": "string"}
    rows = sorted(out.collect(), key=lambda r: (r.ticker or "", r.volume or -1))
    assert len(rows) == 4
    assert [r.volume for r in rows] == [200.0, None, 100.0, None]
    assert [r.ticker for r in rows] == [None, "AAA", "AAA", "CCC"]
    assert [r.note for r in rows] == ["x", None, None, "7"]


def test_single_group_is_unchanged(spark):
    a = spark.createDataFrame([("AAA", None, 1.0, 2.0)], "ticker string, ts timestamp, close double, volume double")
    assert union_by_name([a], TYPES).collect() == a.collect()


def test_times_of_any_stored_type_become_utc_instants(spark):
    want = dt.datetime(2024, 3, 1, 14, 31)
    ns = int((want - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000_000 + 999
    a = spark.createDataFrame([("AAA", want)], "ticker string, ts timestamp")
    b = spark.createDataFrame([("BBB", ns)], "ticker string, ts bigint")
    c = spark.createDataFrame([("CCC", " 2024-03-01 14:31:00 "), ("DDD", "not a time")], "ticker string, ts string")
    d = spark.createDataFrame([("EEE", want)], "ticker string, ts timestamp_ntz")
    out = union_by_name([a, b, c, d], {"ticker": "string", "ts": "timestamp"})
    got = {r.ticker: r.ts for r in out.collect()}
    assert got == {"AAA": want, "BBB": want, "CCC": want, "DDD": None, "EEE": want}


def test_splits_fall_back_to_the_feed_only_when_asked(spark, odd, scratch):
    import os

    import pytest

    from barforge.plans import adjust

    folder = os.path.join(scratch, "feed-only")
    spark.read.parquet(os.path.join(odd, "split_pages.parquet")).write.parquet(os.path.join(folder, "split_pages.parquet"))
    with pytest.raises(Exception):
        adjust.clean_split_table(spark, folder).collect()
    got = adjust.clean_split_table(spark, folder, from_feed_if_missing=True)
    assert sorted(got.collect()) == sorted(adjust.ingest_split_feed(spark, odd).collect())
