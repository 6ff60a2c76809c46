"""Keep fetched and merged stock splits as tables of their own.

Every table is a snapshot root: a new version counts once it is complete, so a reader sees the
previous table or the new one, never a part.  Version names must sort in the order of the runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.operators import feed
from barforge.operators import splits as split_ops
from barforge.session import ensure_utc, materialize
from barforge.sinks import parquet as sink
from barforge.sources.tables import read_table

RAW_FEED = "split_feed_raw"
CLEAN_FEED = "split_feed"
MERGED = "splits"
FEED_EVENTS = "feed_events"
BAD_RESPONSES = "feed_responses_set_aside"
BAD_ELEMENTS = "feed_elements_set_aside"
MISSING_PAGES = "feed_pages_missing"


def replace_table(table: DataFrame, root: str, version: str) -> DataFrame:
    """Write ``table`` as the newest version of ``root`` and read it back.

    A version that readers may already use is never written again.
    """
    spark = table.sparkSession
    if sink.committed_versions(spark, root).where(F.col("version") >= version).count():
        raise ValueError(f"{root} already has version {version} or a later one")
    table.write.mode("overwrite").option("compression", "zstd").parquet(sink.version_path(root, version))
    sink.commit_version(spark, root, version)
    return sink.read_snapshot(spark, root, version)


def save_split_feed(pages: DataFrame, root: str, version: str) -> DataFrame:
    """Save the feed's events as they came and as cleaned; returns the cleaned ones."""
    raw = replace_table(split_ops.flatten_split_pages(pages), os.path.join(root, RAW_FEED), version)
    return replace_table(split_ops.clean_split_rows(raw), os.path.join(root, CLEAN_FEED), version)


def save_feed_responses(responses: DataFrame, root: str, version: str) -> DataFrame:
    """Save the events of raw feed answers, and beside them what was set aside; returns the events.

    The other tables hold the answers that could not be used with the reason, the elements
    that lack a field, and the pages that were named but never fetched whole.
    """
    parsed = materialize(feed.parse_responses(responses))
    elements = feed.feed_elements(parsed)
    bad = parsed.where("reason is not null").select("response_id", "url", "fetched_at", "reason")
    replace_table(bad, os.path.join(root, BAD_RESPONSES), version)
    replace_table(elements.where("problem is not null"), os.path.join(root, BAD_ELEMENTS), version)
    replace_table(feed.missing_pages(parsed), os.path.join(root, MISSING_PAGES), version)
    return replace_table(feed.usable_splits(elements), os.path.join(root, FEED_EVENTS), version)


def split_feed_responses(spark: SparkSession, root: str) -> DataFrame:
    """Split events of the feed's raw answers in a data folder."""
    ensure_utc(spark)
    return feed.usable_splits(feed.feed_elements(feed.parse_responses(read_table(spark, root, "feed_responses"))))


def save_merged_splits(spark: SparkSession, split_events: DataFrame, root: str, version: str) -> DataFrame:
    """Merge the split table with the newest saved feed and replace the merged table."""
    feed = sink.read_snapshot(spark, os.path.join(root, CLEAN_FEED))
    merged = split_ops.merge_split_sources(split_ops.clean_splits(split_events), feed)
    return replace_table(merged, os.path.join(root, MERGED), version)


def saved_splits(spark: SparkSession, root: str) -> DataFrame:
    """Clean split rows of the newest merged table, ready for the price adjustment."""
    return split_ops.expand_copies(sink.read_snapshot(spark, os.path.join(root, MERGED)))
