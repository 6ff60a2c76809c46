"""Jobs that write: snapshots, compaction, the ledger and the adjustment guard."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from barforge.plans import adjust, maintenance, scan
from barforge.sinks import parquet as sink
from barforge.sources.tables import read_table
from tests.compare import assert_same_rows, spark_rows


def test_minute_snapshot_round_trip(spark, sf0001, scratch):
    raw = read_table(spark, sf0001, "minute_bars")
    splits = read_table(spark, sf0001, "split_events")
    out = os.path.join(scratch, "minute_sa")
    ledger = os.path.join(scratch, "ledger")
    res = adjust.run_adjusted_minute_bars(spark, raw, splits, out, version="2025-01-01", ledger_path=ledger,
                                          fail_on_errors=False)
    snap = sink.read_snapshot(spark, out, schema=adjust.MINUTE_SNAPSHOT_SCHEMA).select(*adjust.ADJUSTED_COLUMNS)
    assert_same_rows(spark_rows(snap), spark_rows(adjust.adjusted_minute_bars(spark, sf0001)))
    # cleaned splits and the factors used are saved beside the snapshot
    assert spark.read.parquet(os.path.join(res["path"], "_factors")).count() == adjust.split_factors(spark, sf0001).count()
    assert spark.read.parquet(os.path.join(res["path"], "_splits")).count() == adjust.clean_splits(spark, sf0001).count()
    # every processed source file is in the ledger
    ok_files = res["status"].where(F.col("status") == "OK").count()
    assert spark.read.parquet(ledger).count() == ok_files > 0
    # daily rollup reads the latest committed version
    daily_root = os.path.join(scratch, "daily_sa")
    adjust.run_adjusted_daily_bars(spark, out, daily_root, version="2025-01-02")
    daily = sink.read_snapshot(spark, daily_root, schema=adjust.DAILY_SNAPSHOT_SCHEMA).select(*adjust.DAILY_COLUMNS)
    assert_same_rows(spark_rows(daily), spark_rows(adjust.adjusted_daily_bars(spark, sf0001)))


def test_uncommitted_version_is_not_read(spark, scratch):
    df = spark.createDataFrame([("A", 2024, 1.0)], "ticker string, year int, v double")
    root = os.path.join(scratch, "snap")
    sink.write_snapshot(df, root, "2024-01-01")
    # a later version whose write never committed
    sink.write_partitioned(df.withColumn("v", F.lit(2.0)), sink.version_path(root, "2024-02-01"))
    assert sink.latest_version(spark, root) == "2024-01-01"
    assert sink.read_snapshot(spark, root).first()["v"] == 1.0


def test_overwrite_replaces_only_written_partitions(spark, scratch):
    path = os.path.join(scratch, "parts")
    a = spark.createDataFrame([("A", 2023, 1.0), ("B", 2023, 1.0)], "ticker string, year int, v double")
    sink.write_partitioned(a, path)
    sink.write_partitioned(spark.createDataFrame([("A", 2023, 5.0)], "ticker string, year int, v double"), path)
    got = {(r["ticker"], r["v"]) for r in spark.read.schema("v double, ticker string, year int").parquet(path).collect()}
    assert got == {("A", 5.0), ("B", 1.0)}


def test_guard_refuses_already_adjusted_bars(spark, scratch):
    import datetime as dt

    # made-up bars: a 4-for-1 split on 2024-03-13 where prices already drop nothing (adjusted data)
    rows = []
    for day in (11, 12, 14, 15):
        ts = dt.datetime(2024, 3, day, 14, 0)
        rows.append((f"ticker=XYZ/year=2024/part-0.parquet", day, ts, "XYZ", ts, 100.0, 101.0, 99.0, 100.0, 10.0, 2024))
    raw = spark.createDataFrame(
        rows,
        "src_file string, src_row int, landed_at timestamp, ticker string, ts timestamp, open double, high double, "
        "low double, close double, volume double, year int",
    )
    splits = spark.createDataFrame([("XYZ", "2024-03-13", 4.0, 1.0)], "ticker string, execution_date string, split_to double, split_from double")
    with pytest.raises(adjust.AlreadyAdjustedError):
        adjust.run_adjusted_minute_bars(spark, raw, splits, os.path.join(scratch, "o"), version="v1")
    adjust.run_adjusted_minute_bars(spark, raw, splits, os.path.join(scratch, "o"), version="v1", override_guard=True)


def test_compaction_keeps_every_row_and_skips_done_partitions(spark, sf0001, scratch):
    raw = read_table(spark, sf0001, "minute_bars")
    out = os.path.join(scratch, "compacted")
    first = maintenance.run_compaction(spark, raw, out)
    back = spark.read.schema(
        "ts timestamp, open double, high double, low double, close double, volume double, ticker string, year int"
    ).parquet(out).select("ticker", "ts", "open", "high", "low", "close", "volume", "year")
    assert_same_rows(spark_rows(back), spark_rows(maintenance.compact_minute_files(spark, sf0001)))
    parts = glob.glob(os.path.join(out, "ticker=*", "year=*"))
    assert len(parts) == first["partitions_written"]
    for p in parts:
        files = [f for f in os.listdir(p) if f.endswith(".parquet")]
        assert len(files) == 1 and ".zstd." in files[0]
    again = maintenance.run_compaction(spark, raw, out)
    assert again["partitions_written"] == 0
    assert back.count() == maintenance.compact_minute_files(spark, sf0001).count()


def test_morning_scan_ignores_later_data(spark, sf001, scratch):
    picks = scan.daily_selection(spark, sf001)
    dates = [r["date"] for r in picks.select("date").distinct().orderBy("date").collect()]
    if not dates:
        pytest.skip("no candidates at this scale")
    day = dates[0]
    got = scan.run_morning_scan(spark, sf001, os.path.join(scratch, "picks"), day)
    stored = spark.read.parquet(os.path.join(scratch, "picks"))
    assert stored.count() == got.count()
    # rerunning the date replaces only that date
    scan.run_morning_scan(spark, sf001, os.path.join(scratch, "picks"), day)
    assert spark.read.parquet(os.path.join(scratch, "picks")).count() == got.count()


def test_year_runs_read_neighbouring_source_years(spark, scratch):
    import datetime as dt

    from barforge.streaming.arriving import RAW_MINUTE_SCHEMA

    landed = dt.datetime(2025, 1, 2)
    # made-up bars: the 2024 file holds a bar of New York's 31 December 2023 (02:00 UTC on 1 January)
    rows = [
        ("ticker=AAA/year=2023/part-00000.parquet", 0, landed, "AAA", dt.datetime(2023, 6, 1, 14, 30), 10.0, 10.0, 10.0, 10.0, 100.0, 2023),
        ("ticker=AAA/year=2024/part-00000.parquet", 0, landed, "AAA", dt.datetime(2024, 1, 1, 2, 0), 11.0, 11.0, 11.0, 11.0, 100.0, 2024),
        ("ticker=AAA/year=2024/part-00000.parquet", 1, landed, "AAA", dt.datetime(2024, 6, 3, 14, 30), 12.0, 12.0, 12.0, 12.0, 100.0, 2024),
    ]
    raw = spark.createDataFrame(rows, RAW_MINUTE_SCHEMA)
    splits = spark.createDataFrame([], "ticker string, execution_date string, split_to double, split_from double")
    out = os.path.join(scratch, "by_year")
    first = adjust.run_adjusted_minute_bars(spark, raw, splits, out, version="v1", years=[2023])
    assert sorted(r.path for r in first["status"].collect()) == ["ticker=AAA/year=2023/part-00000.parquet"]
    second = adjust.run_adjusted_minute_bars(spark, raw, splits, out, version="v1", years=[2024])
    assert sorted(r.path for r in second["status"].collect()) == ["ticker=AAA/year=2024/part-00000.parquet"]
    snap = sink.read_snapshot(spark, out, schema=adjust.MINUTE_SNAPSHOT_SCHEMA)
    by_year = sorted((r.year, r.close) for r in snap.collect())
    assert by_year == [(2023, 10.0), (2023, 11.0), (2024, 12.0)]


def test_compaction_refuses_to_write_into_its_source(spark, scratch):
    raw = spark.createDataFrame([], "src_file string, ts timestamp, open double, high double, low double, "
                                     "close double, volume double")
    src = os.path.join(scratch, "raw")
    with pytest.raises(ValueError):
        maintenance.run_compaction(spark, raw, os.path.join(src, "compacted"), source_root=src)
    with pytest.raises(ValueError):
        maintenance.run_compaction(spark, raw, scratch, source_root=src)
