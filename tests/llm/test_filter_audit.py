"""What the text filters remove in every order, against a loop over all documents and orders."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import duckdb
import pytest

from barforge.llm.filter_audit import FILTER_AUDIT_SQL, failure_sets, filter_audit, fold_orders

DOCS = "doc_id long, text string, lang string, failed int, n int"
LABELS = "doc_id long, quality int, toxic int"


def made_up_documents() -> list:
    """Texts that fail different filters; copies under other languages, null and repeated ids among them."""
    varied = " ".join(f"word{i}" for i in range(120))
    texts = [varied, varied, varied + " $", "a b c", "a b c", None, "", " \n ", "AA BB", "x " * 300, varied.upper(), varied + "\u00a0é"]
    rows = [(i, t, ["en", None, "de"][i % 3], 1, 1) for i, t in enumerate(texts)]
    return [*rows, (3, "a b c", "en", 1, 1), (None, "a b c", "de", 1, 1), (None, varied, None, 1, 1), (0, "a b c", "fr", 1, 1)]


def failed_filters(text: str, doc_id, smallest) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return "".join(
        letter
        for letter, fails in zip(
            "ABCDE",
            (
                len(words) < 100,
                100 * len(set(words)) < 80 * len(words),
                100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                re.search("[#$%&*|]", text),
                doc_id is not None and smallest is not None and doc_id > smallest,
            ),
        )
        if fails
    )


def test_every_order_against_a_loop(spark):
    docs, labels = made_up_documents(), [(0, 1, 0), (1, 1, 1), (3, 0, 1), (3, 1, 0), (8, None, 1), (None, 1, 1)]
    good, toxic = {i for i, q, _ in labels if q == 1 and i is not None}, {i for i, _, t in labels if t == 1 and i is not None}
    by_text = {}
    for i, text, *_ in docs:
        by_text.setdefault(text or "", []).append(i)
    smallest = {t: min((i for i in ids if i is not None), default=None) for t, ids in by_text.items()}
    want, shares = Counter(), Counter()
    names = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
    for i, text, lang, *_ in docs:
        fails = failed_filters(text or "", i, smallest[text or ""])
        for order in map("".join, permutations("ABCDE")):
            gone = False
            for step, letter in enumerate(order, 1):
                key, removed = (lang or "", order, step), letter in fails and not gone
                values = (not gone and not removed, removed, letter in fails and gone, fails == letter, removed and i in good, removed and i in toxic)
                for name, value in zip(names, values):
                    want[key, name] += value
                shares[lang or "", letter] += removed
                gone |= removed
    found = fold_orders(failure_sets(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(labels, LABELS))).collect()
    assert len(found) == 4 * 600
    for r in found:
        assert [r[n] for n in names] == [want[(r["part"], r["filter_order"], r["step"]), n] for n in names]
        assert r["shapley"] == shares[r["part"], r["filter_order"][r["step"] - 1]]


def test_no_documents_and_no_labels(spark):
    labels = spark.createDataFrame([], LABELS)
    assert fold_orders(failure_sets(spark.createDataFrame([], DOCS), labels)).isEmpty()
    assert fold_orders(failure_sets(spark.createDataFrame([(1, "a", "en", 1, 1)], DOCS), labels)).where("good_lost > 0").isEmpty()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_equals_its_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{root}/{name}.parquet'")
    assert sorted(map(tuple, filter_audit(spark, root).collect())) == sorted(con.execute(FILTER_AUDIT_SQL).fetchall())
