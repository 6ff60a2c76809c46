"""Judge web pages by rules about their address and, where none fits, by what their host links to.

Rules mark some pages as allowed or blocked.  Trust flows from hosts with allowed pages along the
links, as in PageRank that restarts at these hosts.  Distrust flows from hosts with blocked pages
against the links, since a site answers for what it links to, not for who links to it.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.functions.joins import has_at_most
from barforge.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FOLLOWED = 0.85
ROUNDS = 30
SETTLED = 1e-4
BLOCKED_OVER = 0.5
BROADCAST_HOSTS = 100_000
LINK = r"""(?is)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


class Rule(NamedTuple):
    """Pages of a host and all its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def with_address(pages: DataFrame) -> DataFrame:
    """pages with `host` and `path` of their url; both are empty for a null url or one without ://."""
    part = lambda i: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return pages.withColumns({"host": F.translate(part(1), UPPER, LOWER), "path": part(2)})


def longest_rule(rules: Sequence[Rule]) -> Column:
    """The longest rule that fits `host` and `path`, as a struct of its text and verdict; null if none does."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == r.host) | F.endswith("host", F.lit("." + r.host))) & F.startswith("path", F.lit(r.path))
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """How often pages of one host link to another: source, target, links.  Links within a host don't count."""
    targets = F.regexp_extract_all("html", F.lit(LINK), 1)
    links = pages.where("host <> ''").select(F.col("host").alias("source"), F.explode(targets).alias("target"))
    links = links.withColumn("target", F.translate("target", UPPER, LOWER))
    return links.where("source <> target").groupBy("source", "target").agg(F.count("*").alias("links"))


def host_seeds(judged: DataFrame) -> DataFrame:
    """The shares of each host's pages that rules allow and block, as `trust` and `distrust`."""
    share = lambda verdict: F.avg(F.when(F.col("found.verdict") == verdict, 1.0).otherwise(0.0))
    return judged.where("host <> ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))


def spread_scores(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Trust and distrust of each host (host, trust, distrust) after both have flowed along the links.

    A host's trust is its own plus 85% of that of hosts linking to it, which each share theirs out by
    their links.  Its distrust is its own plus 85% of that of hosts it links to, which share theirs
    out over the links they get.  What reaches a host without further links stays there.  Rounds
    go on until no score changes by more than 0.0001, 30 times at most.
    """
    out = links.groupBy(F.col("source")).agg(F.sum("links").alias("n"))
    into = links.groupBy(F.col("target")).agg(F.sum("links").alias("n"))
    forward = links.join(out, "source").select(F.col("source").alias("host"), F.lit("trust").alias("kind"), F.col("target").alias("to"), F.expr("links / n").alias("share"))
    backward = links.join(into, "target").select(F.col("target").alias("host"), F.lit("distrust").alias("kind"), F.col("source").alias("to"), F.expr("links / n").alias("share"))
    flows = materialize(forward.union(backward))
    own = materialize(seeds.unpivot("host", ["trust", "distrust"], "kind", "score").where("score > 0"))
    scores, fresh = own, own
    for _ in range(ROUNDS):
        # What arrived in the last round is passed on in this one.
        moved = fresh.join(flows, ["host", "kind"]).groupBy(F.col("to").alias("host"), "kind").agg((FOLLOWED * F.sum(F.col("score") * F.col("share"))).alias("score"))
        fresh = materialize(moved.where(F.col("score") > SETTLED))
        if fresh.isEmpty():
            break
        scores = scores.union(fresh)
    total = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind)
    return scores.groupBy("host").agg(total("trust"), total("distrust"))


def judge_pages(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Adds host, path, rule and verdict (allow or block) to pages with `url` and `html`; html itself is dropped.

    The longest fitting rule decides.  Without one, a page is blocked if the distrust of its host exceeds its
    trust by more than half of what a host has whose pages are all blocked.  Hosts without links and
    rules, and pages without a host, are allowed.  Columns named like the added ones are replaced.
    Repeated rows get the same verdict, and an empty table gives an empty one.
    """
    judged = with_address(pages).withColumn("found", longest_rule(rules))
    scores = spread_scores(host_seeds(judged), host_links(judged))
    bad = materialize(scores.where(F.col("distrust") - F.col("trust") > BLOCKED_OVER).select("host", F.lit("block").alias("of_host")))
    bad = F.broadcast(bad) if has_at_most(bad, BROADCAST_HOSTS) else bad
    verdict = F.coalesce("found.verdict", "of_host", F.lit("allow"))
    return judged.drop("html").join(bad, "host", "left").withColumns({"rule": F.col("found.rule"), "verdict": verdict}).drop("found", "of_host")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages to keep, by rules about their address or else by the standing of their host."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return judge_pages(pages).select("page_id", "host", "path", "rule", "verdict")


PAGE_RULES_SQL = r"""
WITH parts AS (
  SELECT page_id, translate(COALESCE(regexp_extract(url, '(?s)^.*?://([^/?#]*)', 1), ''),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         COALESCE(regexp_extract(url, '(?s)^.*?://[^/?#]*([^?#]*)', 1), '') AS path
  FROM pages
)
SELECT page_id, host, path,
       CASE WHEN regexp_matches(host, '(^|\.)example\.(net)$') AND starts_with(path, '/en/') THEN 'example.net/en/'
            WHEN regexp_matches(host, '(^|\.)example\.com$') AND starts_with(path, '/de/') THEN 'example.com/de/'
            WHEN regexp_matches(host, '(^|\.)org$') AND starts_with(path, '/fr/') THEN 'org/fr/'
            WHEN regexp_matches(host, '(^|\.)net$') AND starts_with(path, '/') THEN 'net/' END AS rule
FROM parts
"""
