"""Reading a raw minute-file tree whose files drift in schema, and preferring its compacted copy."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from barforge.plans import maintenance
from barforge.sources import minute as minute_src
from barforge.sources import tree
from tests.compare import assert_same_rows, spark_rows

T0 = dt.datetime(2024, 3, 1, 14, 31)


def _ns(t: dt.datetime) -> int:
    return int((t - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000_000


@pytest.fixture(scope="module")
def raw_tree(tmp_path_factory):
    import pyarrow as pa
    import pyarrow.parquet as pq

    root = str(tmp_path_factory.mktemp("tree"))

    def put(rel, table):
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        pq.write_table(table, path)

    m = dt.timedelta(minutes=1)
    put("ticker=AAA/year=2024/part-00000.parquet", pa.table({
        "ticker": ["AAA", "AAA", None], "ts": [T0, T0 + m, T0 + 2 * m],
        "open": [1.0, 2.0, 3.0], "high": [1.5, 2.5, 3.5], "low": [0.5, 1.5, 2.5],
        "close": [1.0, float("nan"), 3.0], "volume": [10.0, 20.0, 30.0],
    }))
    # a later fix file from another writer: no ticker column, integer volume, times as epoch nanoseconds
    put("ticker=AAA/year=2024/part-00001-fix.parquet", pa.table({
        "ts": pa.array([_ns(T0 + 3 * m)], pa.int64()), "open": [4.0], "high": [4.0], "low": [4.0], "close": [4.0],
        "volume": pa.array([40], pa.int64()),
    }))
    # a numeric-looking ticker folder, times written as text, and no high/low columns
    put("ticker=0700/year=2023/part-00000.parquet", pa.table({
        "ts": ["2023-06-01 14:00:00", "not a time"], "open": [5.0, 6.0], "close": [5.0, 6.0],
        "volume": pa.array([50, 60], pa.int64()),
    }))
    put("ticker=BBB/year=bad/data.parquet", pa.table({"ts": [T0], "close": [7.0], "volume": [70.0]}))
    # files that are not data: a marker, an empty part file and a broken one
    open(os.path.join(root, "ticker=AAA/year=2024/_SUCCESS"), "w").close()
    open(os.path.join(root, "ticker=AAA/year=2024/part-00002.parquet"), "w").close()
    os.makedirs(os.path.join(root, "ticker=CCC/year=2024"), exist_ok=True)
    with open(os.path.join(root, "ticker=CCC/year=2024/part-00000.parquet"), "wb") as f:
        f.write(b"made-up bytes that are not parquet")
    return root


def test_reads_every_readable_file_by_name(spark, raw_tree):
    raw = tree.read_minute_tree(spark, raw_tree)
    assert raw.columns == list(minute_src.RAW_TYPES)
    rows = raw.collect()
    assert len(rows) == 3 + 1 + 2 + 1
    by_file = {}
    for r in rows:
        by_file.setdefault(r.src_file.split("/ticker=")[1], []).append(r)
    assert sorted(by_file) == ["0700/year=2023/part-00000.parquet", "AAA/year=2024/part-00000.parquet",
                               "AAA/year=2024/part-00001-fix.parquet", "BBB/year=bad/data.parquet"]
    aaa = sorted(by_file["AAA/year=2024/part-00000.parquet"], key=lambda r: r.src_row)
    assert [r.src_row for r in aaa] == [0, 1, 2]
    assert [r.ticker for r in aaa] == ["AAA", "AAA", None]
    (fix,) = by_file["AAA/year=2024/part-00001-fix.parquet"]
    assert (fix.ticker, fix.ts, fix.volume) == (None, T0 + dt.timedelta(minutes=3), 40.0)
    hk = sorted(by_file["0700/year=2023/part-00000.parquet"], key=lambda r: r.src_row)
    assert [r.ts for r in hk] == [dt.datetime(2023, 6, 1, 14, 0), None]
    assert [r.high for r in hk] == [None, None]
    assert all(r.landed_at is not None for r in rows)


def test_canonical_scan_of_a_tree(spark, raw_tree):
    bars = minute_src.scan_minute_bars(tree.read_minute_tree(spark, raw_tree)).collect()
    assert sorted({(b.ticker, b.year) for b in bars}, key=str) == sorted({("AAA", 2024), ("0700", 2023), ("BBB", None)}, key=str)
    assert len(bars) == 6


def test_unreadable_files_are_listed_not_read(spark, raw_tree):
    keys = {r.path.split("/ticker=")[1]: r.schema_key for r in tree.file_schemas(tree.list_data_files(spark, raw_tree)).collect()}
    assert keys["CCC/year=2024/part-00000.parquet"] is None
    assert "AAA/year=2024/part-00002.parquet" not in keys
    assert keys["AAA/year=2024/part-00000.parquet"].startswith("ticker:string;ts:timestamp")


def test_prefers_the_compacted_copy(spark, raw_tree, scratch):
    out = os.path.join(scratch, "compacted")
    raw = tree.read_minute_tree(spark, raw_tree)
    summary = maintenance.run_compaction(spark, raw, out)
    assert summary["partitions_written"] == 2
    again = tree.read_minute_tree(spark, raw_tree, compacted_root=out)
    assert all("/compacted/" in r.src_file for r in again.select("src_file").collect())
    assert again.count() == 6
    missing = tree.read_minute_tree(spark, raw_tree, compacted_root=os.path.join(scratch, "not-there"))
    assert missing.count() == 7


def test_footer_issues(spark, raw_tree):
    from barforge.sources.tree import footer_issues

    got = {
        (r.id.split("/ticker=")[1], r.issue, r.detail)
        for r in footer_issues(tree.file_schemas(tree.list_data_files(spark, raw_tree))).collect()
    }
    assert got == {
        ("CCC/year=2024/part-00000.parquet", "unreadable", ""),
        ("0700/year=2023/part-00000.parquet", "missing_columns", "high,low"),
        ("BBB/year=bad/data.parquet", "missing_columns", "open,high,low"),
    }


def test_batched_compaction_matches_one_pass(spark, raw_tree, scratch):
    one = os.path.join(scratch, "one-pass")
    batched = os.path.join(scratch, "batched")
    maintenance.run_compaction(spark, tree.read_minute_tree(spark, raw_tree), one)
    res = maintenance.run_compaction_in_batches(spark, raw_tree, batched, tickers_per_batch=1)
    assert (res["batches"], res["empty_batches"]) == (4, 1)
    assert res["partitions_written"] == 2
    cols = "ts timestamp, open double, high double, low double, close double, volume double, ticker string, year int"
    a = spark_rows(spark.read.schema(cols).parquet(one))
    assert len(a) == 6
    assert_same_rows(spark_rows(spark.read.schema(cols).parquet(batched)), a)
    again = maintenance.run_compaction_in_batches(spark, raw_tree, batched, tickers_per_batch=2)
    assert again["partitions_written"] == 0


def test_only_files_of_the_wanted_years_are_opened(spark, raw_tree, monkeypatch):
    opened, schemas = [], tree.file_schemas
    monkeypatch.setattr(tree, "file_schemas", lambda files: opened.extend(r["path"] for r in files.collect()) or schemas(files))
    assert tree.read_minute_tree(spark, raw_tree, years=[2023]).count() == 2
    assert len(opened) == 1 and "year=2023" in opened[0]
