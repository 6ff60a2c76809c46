"""Raw feed answers: JSON in many shapes, damaged and late answers.  All answers are made up."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from barforge.operators import feed
from barforge.operators import splits as split_ops
from barforge.plans import split_tables
from barforge.sinks import parquet as sink
from tests.compare import assert_same_rows, spark_rows

SCHEMA = "response_id long, url string, fetched_at timestamp, status int, body string"
SPLIT = {"ticker": "AbC ", "execution_date": "2024-02-29", "split_to": 2, "split_from": 1}
WANTED = ("AbC ", dt.date(2024, 2, 29), 2.0, 1.0)


def answers(spark, *rows):
    """Answers (url, hour, status, body), numbered from 0."""
    made = [(i, url, dt.datetime(2025, 1, 1, hour), status, body) for i, (url, hour, status, body) in enumerate(rows)]
    return feed.parse_responses(spark.createDataFrame(made, SCHEMA))


def page(*results, **more) -> str:
    return json.dumps({"results": list(results), **more})


@pytest.mark.parametrize("element", [
    SPLIT,
    {"TICKER": "AbC ", "Ex_Date": " 2024-02-29T00:00:00 ", "split_TO": " 2.0 ", "Split_From": "1.", "extra": {"ticker": "no"}},
    {"date": "2024-02-29", "execution_date": None, "split_from": 1.0, "split_to": 2e0, "ticker": "AbC "},
    {"ticker": None, "Ticker": "AbC ", "date": "2024-02-29", "split_from": "+1", "split_to": "2"},
])
def test_shapes_that_mean_the_same(spark, element):
    for body in (page(element), json.dumps({"Results": [element]}, indent=3), page(element).replace("AbC", "\\u0041b\\u0043")):
        rows = feed.usable_splits(feed.feed_elements(answers(spark, ("a", 1, 200, body)))).collect()
        assert [tuple(r)[2:] for r in rows] == [WANTED]


def test_elements_that_lack_something(spark):
    bad = [7, None, [], {}, {**SPLIT, "ticker": 5}, {**SPLIT, "execution_date": "2023-02-29"}, {**SPLIT, "execution_date": 20240229},
           {**SPLIT, "execution_date": "soon", "date": "2024-01-02"}, {**SPLIT, "split_to": 0}, {**SPLIT, "split_from": "1e1"},
           {**SPLIT, "split_to": True}, {**SPLIT, "split_to": None}]
    body = page(*bad, SPLIT, SPLIT).replace('"split_to": 0', '"split_to": 1e999')
    elements = feed.feed_elements(answers(spark, ("a", 1, 200, body)))
    assert [r["position"] for r in feed.usable_splits(elements).orderBy("position").collect()] == [len(bad), len(bad) + 1]
    problems = [r["problem"] for r in elements.orderBy("position").collect()]
    assert problems == ["no ticker"] * 5 + ["no date"] * 3 + ["no ratio"] * 4 + [None] * 2


@pytest.mark.parametrize("status,body,reason", [
    (200, None, "not a complete JSON text"), (200, "", "not a complete JSON text"), (200, page(SPLIT)[:-1], "not a complete JSON text"),
    (200, page(SPLIT) + "{}", "not a complete JSON text"), (200, '{"results": [NaN]}', "not a complete JSON text"),
    (200, "<html></html>", "not a complete JSON text"), (200, "[" * 100_000, "not a complete JSON text"), (200, "[]", "not a JSON object"),
    (200, '{"results": {}}', "results is not a list"), (503, page(SPLIT), "status 503"), (None, page(SPLIT), "status None"),
    (200, "{}", None), (200, '{"results": null}', None), (200, " " + page() + "\n", None),
])
def test_reasons_for_setting_answers_aside(spark, status, body, reason):
    assert answers(spark, ("a", 1, status, body)).first()["reason"] == reason


def test_latest_good_answer_counts_and_missing_pages_are_named(spark):
    other = {**SPLIT, "ticker": "NEW"}
    parsed = answers(
        spark,
        ("a", 5, 200, page(SPLIT, next_url="b")), ("a", 3, 200, page(other, next_url="z")), ("a", 9, 200, "{"), ("a", 9, 429, page(other)),
        ("b", 5, 200, page(other, next_url="c")), ("b", 5, 200, page(SPLIT, other, next_url="d")), ("c", 1, 200, "{"), ("d", 1, 500, None),
    )
    found = feed.usable_splits(feed.feed_elements(parsed)).orderBy("response_id", "position").collect()
    assert [(r["response_id"], r["position"], r["ticker"]) for r in found] == [(0, 0, "AbC "), (5, 0, "AbC "), (5, 1, "NEW")]
    assert [r["url"] for r in feed.missing_pages(parsed).collect()] == ["d"]


def test_text_pages_give_the_events_of_parsed_ones(spark, sf0001, scratch):
    pages = spark.read.parquet(f"{sf0001}/split_pages.parquet")
    text = pages.selectExpr("page_no response_id", "string(page_no) url", "timestamp'2025-01-01' fetched_at", "200 status",
                            "to_json(struct(results, next_url)) body")
    damaged = text.limit(1).selectExpr("-1L", "'cut'", "fetched_at", "status", "left(body, 9)")
    events = split_tables.save_feed_responses(text.union(damaged), scratch, "v1")
    want = split_ops.clean_split_rows(split_ops.flatten_split_pages(pages)).select("ticker", "date", "split_to", "split_from")
    assert_same_rows(spark_rows(events.drop("response_id", "position")), spark_rows(want))
    set_aside = sink.read_snapshot(spark, os.path.join(scratch, split_tables.BAD_RESPONSES)).collect()
    assert [(r["response_id"], r["reason"]) for r in set_aside] == [(-1, "not a complete JSON text")]
