"""Saved split tables: what the feed and the split table hold, and what a reader sees of a run that failed."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from barforge.plans import split_tables
from barforge.sinks.parquet import read_snapshot, version_path

EVENT = "ticker string, execution_date string, split_to double, split_from double"


@pytest.fixture
def pages(spark):
    # made-up feed pages: one event twice, one without a usable date, one empty page
    events = [("AA", "2024-03-01", 2.0, 1.0), ("AA", "2024-03-01", 2.0, 1.0), ("BB", "n/a", 3.0, 1.0), ("CC", "2024-05-02T00:00:00", 1.0, 4.0)]
    return spark.createDataFrame([(1, events, "next"), (2, [], None)], f"page_no long, results array<struct<{EVENT.replace(' string', ':string').replace(' double', ':double')}>>, next_url string")


def test_feed_and_merged_tables(spark, pages, tmp_path):
    root = str(tmp_path)
    clean = split_tables.save_split_feed(pages, root, "2024-06-01")
    assert read_snapshot(spark, os.path.join(root, split_tables.RAW_FEED)).count() == 4
    assert sorted(r["ticker"] for r in clean.collect()) == ["AA", "AA", "CC"]

    table = spark.createDataFrame([("AA", "2024-03-01", 2.0, 1.0), ("DD", "2023-01-05", 5.0, 1.0)], EVENT)
    merged = split_tables.save_merged_splits(spark, table, root, "2024-06-01")
    found = {r["ticker"]: (r["in_table"], r["in_feed"], r["copies"]) for r in merged.collect()}
    assert found == {"AA": (True, True, 2), "CC": (False, True, 1), "DD": (True, False, 1)}
    steps = sorted((r["ticker"], r["split_step"]) for r in split_tables.saved_splits(spark, root).collect())
    assert steps == [("AA", 0.5), ("AA", 0.5), ("CC", 4.0), ("DD", 0.2)]


def test_a_failed_run_leaves_the_previous_table(spark, tmp_path):
    root = str(tmp_path / "splits")
    rows = spark.range(3)
    split_tables.replace_table(rows, root, "1")
    with pytest.raises(Exception, match="stopped"):
        split_tables.replace_table(rows.select(F.when(F.col("id") > 1, F.raise_error(F.lit("stopped")).cast("long")).otherwise(F.col("id")).alias("id")), root, "2")
    rows.limit(1).write.mode("overwrite").parquet(version_path(root, "2"))  # all data there, not committed
    assert read_snapshot(spark, root).count() == 3
    assert split_tables.replace_table(spark.range(5), root, "2").count() == 5
    with pytest.raises(ValueError, match="already has version"):
        split_tables.replace_table(rows, root, "2")
    assert read_snapshot(spark, root).count() == 5
