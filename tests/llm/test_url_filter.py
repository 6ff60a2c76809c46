"""Rules about addresses, and the standing of hosts against matrix products over a small web."""

from __future__ import annotations

import re

import duckdb
import numpy as np
import pytest

from barforge.llm.url_filter import BLOCKED_OVER, FOLLOWED, PAGE_RULES_SQL, Rule, judge_pages, page_verdicts

RULES = (Rule("block", "bad.test", "/"), Rule("allow", "good.test", "/"), Rule("allow", "fine.bad.test", "/a/"))
SCHEMA = "page_id long, url string, html string, rule int, source string, score int"


def made_up_web() -> list:
    """Invented pages: hosts 0 to 11 link to each other and to hosts with rules."""
    draw = np.random.default_rng(4)
    hosts = [f"h{i}.test" for i in range(12)] + ["bad.test", "x.bad.test", "good.test", "www.good.test"]
    rows = []
    for n in range(120):
        links = [hosts[i] for i in draw.integers(0, len(hosts), draw.integers(0, 4))]
        if n % 16 == 3:
            links = ["bad.test", "BAD.test", "x.bad.test"] * 3
        html = "".join(f"<p>x</p><A class=a\n href='{s}//{h}/p?q'>t</a>" for h, s in zip(links, ["http:", "HTTPS:", ""] * 3))
        rows.append((n, f"http://{hosts[n % 16].upper()}/p{n}?x#y", html + '<a href="/here">', 1, "s", 1))
    odd = [None, "", "no address", "http://", "http://bad.test", "ftp://fine.BAD.test/a/b?c://d", "x://notbad.test/", "http://h1.test#/a/"]
    return [*rows, *((200 + i, url, None, 1, None, 1) for i, url in enumerate(odd)), rows[0]]


def address(url) -> tuple[str, str]:
    _, found, rest = (url or "").partition("://")
    rest = rest.split("?")[0].split("#")[0] if found else ""
    host, slash, path = rest.partition("/")
    return host.lower(), slash + path


def rule_of(host: str, path: str):
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fits, key=lambda r: len(r.host + r.path), default=None)


def test_verdicts_against_matrix_products(spark):
    pages = made_up_web()
    addresses = [address(p[1]) for p in pages]
    links = [(a[0], t.lower()) for a, p in zip(addresses, pages) for t in re.findall(r"href='[^/]*//([^/]+)", p[2] or "")]
    hosts = sorted({a[0] for a in addresses} | {t for _, t in links} - {""})
    number = {h: i for i, h in enumerate(hosts)}
    graph = np.zeros((len(hosts), len(hosts)))
    for source, target in links:
        graph[number[source], number[target]] += source != target
    own = np.zeros((2, len(hosts)))
    for kind, verdict in enumerate(("allow", "block")):
        for h, i in number.items():
            rules = [rule_of(*a) for a in addresses if a[0] == h and h]
            own[kind, i] = np.mean([r is not None and r.verdict == verdict for r in rules]) if rules else 0
    out = graph / np.maximum(graph.sum(1, keepdims=True), 1)
    into = graph / np.maximum(graph.sum(0, keepdims=True), 1)
    eye = np.eye(len(hosts))
    trust = np.linalg.solve(eye - FOLLOWED * out.T, own[0])
    distrust = np.linalg.solve(eye - FOLLOWED * into, own[1])
    want = []
    for page, (host, path) in zip(pages, addresses):
        rule = rule_of(host, path)
        i = number.get(host)
        bad = bool(host) and i is not None and distrust[i] - trust[i] > BLOCKED_OVER
        want.append((page[0], host, path, rule and rule.host + rule.path, rule.verdict if rule else "block" if bad else "allow"))
    found = judge_pages(spark.createDataFrame(pages, SCHEMA).repartition(3), RULES).select("page_id", "host", "path", "rule", "verdict")
    order = lambda r: (r[0], r[1])
    assert sorted(map(tuple, found.collect()), key=order) == sorted(want, key=order)
    assert {w[4] for w in want if w[3] is None} == {"allow", "block"}


def test_no_pages(spark):
    assert judge_pages(spark.createDataFrame([], SCHEMA)).isEmpty()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_addresses_and_rules_equal_the_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM '{root}/pages.parquet'")
    found = page_verdicts(spark, root).drop("verdict").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, con.execute(PAGE_RULES_SQL).fetchall()))
