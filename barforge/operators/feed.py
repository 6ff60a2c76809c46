"""Split events from the raw answers of a paged web feed, whose JSON drifts in shape and is sometimes damaged."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.functions.columns import parse_split_date

DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)")
DATE_KEYS = ("execution_date", "ex_date", "date")
ELEMENTS = "array<struct<position: int, ticker: string, day: string, split_to: double, split_from: double>>"
PARSED = f"response_id long, url string, fetched_at timestamp, reason string, next_url string, elements {ELEMENTS}"


def any_case(pairs: list) -> dict:
    """A JSON object whose keys match in any case; of several such keys the first with a value counts."""
    found: dict = {}
    for key, value in pairs:
        if found.get(key.lower()) is None:
            found[key.lower()] = value
    return found


def no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def text_or_none(value) -> str | None:
    """A JSON string as valid Unicode; None for anything else."""
    return value.encode("utf-8", "replace").decode() if isinstance(value, str) else None


def number_or_none(value) -> float | None:
    """A JSON number, or text that is a decimal number."""
    if isinstance(value, str) and DECIMAL.fullmatch(value.strip()):
        return float(value)
    return value if isinstance(value, float) else None


def parse_element(position: int, element) -> dict:
    """The fields of one feed entry as far as they have the right kind; all are None if it is not an object."""
    found = element if isinstance(element, dict) else {}
    day = next((found[k] for k in DATE_KEYS if found.get(k) is not None), None)
    return {
        "position": position, "ticker": text_or_none(found.get("ticker")), "day": text_or_none(day),
        "split_to": number_or_none(found.get("split_to")), "split_from": number_or_none(found.get("split_from")),
    }


def parse_answer(status: int | None, body: str | None) -> tuple[str | None, str | None, list]:
    """(why the answer can't be used or None, next_url, elements) of one answer."""
    if status != 200:
        return f"status {status}", None, []
    try:
        page = json.loads(body or "", object_pairs_hook=any_case, parse_constant=no_constant, parse_int=float)
    except (ValueError, RecursionError):
        return "not a complete JSON text", None, []
    if not isinstance(page, dict):
        return "not a JSON object", None, []
    results = page.get("results")
    if results is not None and not isinstance(results, list):
        return "results is not a list", None, []
    return None, text_or_none(page.get("next_url")), [parse_element(i, e) for i, e in enumerate(results or [])]


def parse_responses(responses: DataFrame) -> DataFrame:
    """Every answer with its elements, or the reason why it is set aside.

    An answer is good if its status is 200 and its body is one complete JSON object whose
    ``results`` is a list, null or missing.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = ("response_id", "url", "fetched_at")
        for batch in batches:
            parsed = [parse_answer(s, b) for s, b in zip(batch["status"].to_pylist(), batch["body"].to_pylist())]
            reasons, following, elements = (list(c) for c in zip(*parsed)) if parsed else ([], [], [])
            fields = [("position", pa.int32()), ("ticker", pa.string()), ("day", pa.string()), ("split_to", pa.float64()), ("split_from", pa.float64())]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), pa.array(reasons, pa.string()), pa.array(following, pa.string()), pa.array(elements, pa.list_(pa.struct(fields)))],
                names=[*kept, "reason", "next_url", "elements"],
            )

    columns = responses.select(F.col("response_id").cast("long"), "url", F.col("fetched_at").cast("timestamp"), "status", "body")
    return columns.mapInArrow(run, PARSED)


def counting_responses(parsed: DataFrame) -> DataFrame:
    """The latest good answer of each url; a damaged one never replaces it."""
    good = parsed.where("reason is null")
    newest = good.groupBy("url").agg(F.max(F.struct("fetched_at", "response_id")).alias("newest"))
    return good.join(newest.select(F.col("newest.response_id").alias("response_id")), "response_id", "left_semi")


def feed_elements(parsed: DataFrame) -> DataFrame:
    """Elements of the counting answers, with what is wrong with those that can't be used."""
    rows = counting_responses(parsed).select("response_id", F.explode("elements").alias("e")).select("response_id", "e.*")
    rows = rows.withColumn("date", parse_split_date("day")).drop("day")
    finite = lambda c: F.coalesce((F.col(c) > 0) & (F.col(c) < float("inf")), F.lit(False))
    problem = (
        F.when(F.col("ticker").isNull(), "no ticker").when(F.col("date").isNull(), "no date")
        .when(~finite("split_to") | ~finite("split_from"), "no ratio")
    )
    return rows.withColumn("problem", problem)


def usable_splits(elements: DataFrame) -> DataFrame:
    """The split events, repeated ones included."""
    return elements.where("problem is null").select("response_id", "position", "ticker", "date", "split_to", "split_from")


def missing_pages(parsed: DataFrame) -> DataFrame:
    """Pages that a counting answer names as the next one, but that no good answer covers."""
    named = counting_responses(parsed).where("next_url is not null").select(F.col("next_url").alias("url")).distinct()
    return named.join(parsed.where("reason is null").select("url").distinct(), "url", "left_anti")
