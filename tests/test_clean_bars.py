"""Stored clean bars give the jobs' results without a shuffle of bars, and are left aside once they are out of date."""

from __future__ import annotations

import os
import re

import pytest

from barforge.plans import adjust, scan, validate
from barforge.sources.clean_bars import stored_clean_bars
from tests.compare import assert_same_rows, spark_rows


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Two folders with the tables of a small one; the second also has stored clean bars."""
    from tests.conftest import data_dir

    source, made = data_dir("odd"), []
    for name in ("plain", "stored"):
        made.append(str(tmp_path_factory.mktemp(name)))
        for table in ("minute_bars", "split_events", "daily_bars", "trading_days"):
            spark.read.parquet(f"{source}/{table}.parquet").write.parquet(f"{made[-1]}/{table}.parquet")
    adjust.run_clean_bars(spark, made[1], buckets=5)
    return made


@pytest.mark.parametrize(
    "query",
    [adjust.adjusted_minute_bars, adjust.adjusted_daily_bars, adjust.regular_session_ohlcv, validate.minute_gaps, scan.morning_surge],
)
def test_same_results_as_from_raw_bars(spark, folders, query):
    plain, stored = folders
    assert_same_rows(spark_rows(query(spark, stored)), spark_rows(query(spark, plain)), abs_=1e-7)


@pytest.mark.parametrize("query", [adjust.adjusted_daily_bars, adjust.regular_session_ohlcv, scan.morning_surge, validate.minute_gaps])
def test_plan_has_no_exchange_of_bars(spark, folders, query):
    by_day = re.compile(r"Exchange hashpartitioning\(ticker#\d+, date#\d+")
    plans = [query(spark, folder)._jdf.queryExecution().executedPlan().toString() for folder in folders]
    above_scan, scan_found, _ = plans[1].partition("Bucketed: true")  # the splits come after it
    assert by_day.search(plans[0]) and scan_found and not by_day.search(above_scan)


def test_added_raw_bars_put_the_store_out_of_use(spark, tmp_path, folders):
    root = str(tmp_path)
    spark.read.parquet(f"{folders[0]}/minute_bars.parquet").limit(50).coalesce(1).write.parquet(f"{root}/minute_bars.parquet")
    assert stored_clean_bars(spark, root) is None
    adjust.run_clean_bars(spark, root, buckets=2)
    assert stored_clean_bars(spark, root).count() == adjust.clean_bars(spark, root, keep_seq=True).count()
    late = spark.read.parquet(f"{folders[0]}/minute_bars.parquet").limit(60)
    late.write.mode("append").parquet(f"{root}/minute_bars.parquet")
    assert stored_clean_bars(spark, root) is None
    assert os.path.isdir(f"{root}/clean_bars")
