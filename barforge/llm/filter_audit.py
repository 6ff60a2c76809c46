"""Show what each text filter removes in every order in which the filters can be applied.

Documents are counted by the set of filters they fail.  There are at most 32 such sets for a part of
the corpus, so all 120 orders are worked out from these counts and not from the documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILTERS = "ABCDE"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
SPACES = "[\\x20\\x09-\\x0D]+"


def failed_conditions(text: Column) -> list[Column]:
    """Which of the four conditions on a text alone it fails.

    Under 100 words; distinct words below 80% of all; capital letters above 10% of all
    characters; one of the characters #$%&*|.
    """
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return [
        F.size(words) < 100,
        100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        100 * capitals > 10 * F.length(text),
        text.rlike("[#$%&*|]"),
    ]


def labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """docs with `good` and `toxic`, 1 where a label row of the document says so.

    Documents without an id have no labels; they get keys of their own, so that they don't meet in one task.
    """
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("_key"), F.lit(True).alias("_known")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    keyed = docs.withColumn("_known", F.col("doc_id").isNotNull())
    keyed = keyed.withColumn("_key", F.coalesce("doc_id", F.xxhash64("digest", "part")))
    return keyed.join(marks, ["_key", "_known"], "left").fillna(0, ["good", "toxic"])


def failure_sets(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents of each part by the set of filters they fail: part, failed (a bit for each filter), n, good, toxic.

    The last filter fails a document if one with a smaller id has the same text.  Texts are
    compared by SHA-256.  Copies are counted before they are shuffled, so a text may have any number of them.
    """
    text = F.coalesce("text", F.lit(""))
    failed = sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(failed_conditions(text))), F.lit(0))
    judged = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"), failed.alias("failed")
    )
    kind = ["digest", "part", "failed", "good", "toxic"]
    ids = labelled(judged, labels).groupBy("_key", "_known", "doc_id", *kind).agg(F.count("*").alias("n"))
    texts = ids.groupBy(*kind).agg(
        F.sum("n").alias("n"),
        F.min("doc_id").alias("first"),
        F.coalesce(F.min_by("n", "doc_id"), F.lit(0)).alias("n_first"),
        F.coalesce(F.sum(F.when(F.col("doc_id").isNull(), F.col("n"))), F.lit(0)).alias("n_without_id"),
    )
    earliest = texts.withColumn("earliest", F.expr("min(first) over (partition by digest)"))
    original = F.col("n_without_id") + F.when(F.col("first") == F.col("earliest"), F.col("n_first")).otherwise(0)
    copy_bit = 1 << (len(FILTERS) - 1)
    both = F.array(
        F.struct(F.col("failed"), original.alias("n")),
        F.struct((F.col("failed") + copy_bit).alias("failed"), (F.col("n") - original).alias("n")),
    )
    split = earliest.select("part", "good", "toxic", F.explode(both).alias("set")).select("part", "good", "toxic", "set.*")
    return split.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )


def fold_orders(sets: DataFrame, filters: Sequence[str] = FILTERS) -> DataFrame:
    """What each filter removes at each step of each order, from `part`, `failed`, `n`, `good` and `toxic`.

    Each failure set folds over the array of all orders into one struct of counts for each order
    and step; a part's structs are summed place by place.  Every part has all orders and steps,
    with zeros where nothing happens; an empty table gives no rows.  Work grows with the factorial
    of the number of filters.
    """
    names = ["".join(order) for order in permutations(filters)]
    bits = [[1 << filters.index(f) for f in order] for order in permutations(filters)]
    orders = F.lit(bits)
    struct_type = ", ".join(f"{c}: bigint" for c in COUNTS)

    def step(cell: Column, seen: Column, bit: Column) -> Column:
        """The counts of one failure set where filter `bit` follows the filters `seen`."""
        failed = cell["failed"]
        fails, earlier = failed.bitwiseAND(bit) != 0, failed.bitwiseAND(seen) != 0
        removed = fails & ~earlier
        weigh = lambda holds, weight: F.when(holds, cell[weight]).otherwise(0)
        values = [weigh(~fails & ~earlier, "n"), weigh(removed, "n"), weigh(fails & earlier, "n"), weigh(failed == bit, "n"),
                  weigh(removed, "good"), weigh(removed, "toxic")]
        return F.struct(*[v.cast("long").alias(c) for v, c in zip(values, COUNTS)])

    def along(cell: Column, order: Column) -> Column:
        start = F.struct(F.lit(0).alias("seen"), F.array().cast(f"array<struct<{struct_type}>>").alias("steps"))
        return F.aggregate(
            order,
            start,
            lambda so_far, bit: F.struct(
                so_far["seen"].bitwiseOR(bit).alias("seen"),
                F.concat(so_far["steps"], F.array(step(cell, so_far["seen"], bit))).alias("steps"),
            ),
            lambda done: done["steps"],
        )

    def add(a: Column, b: Column) -> Column:
        return F.struct(*[(a[c] + b[c]).alias(c) for c in COUNTS])

    places = len(names) * len(filters)
    nothing = F.array_repeat(F.struct(*[F.lit(0).cast("long").alias(c) for c in COUNTS]), places)
    cells = sets.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells"))
    merged = cells.select(
        "part",
        F.aggregate("cells", nothing, lambda total, cell: F.zip_with(total, F.flatten(F.transform(orders, lambda o: along(cell, o))), add)).alias("counts"),
    )
    of_filter = lambda bit: F.aggregate(
        F.zip_with("counts", F.flatten(orders), lambda c, b: F.when(b == bit, c["removed"]).otherwise(0)), F.lit(0).cast("long"), lambda a, x: a + x
    )
    shares = merged.withColumn("shares", F.transform(F.lit([1 << i for i in range(len(filters))]), of_filter))
    rows = shares.select("part", "shares", F.posexplode("counts").alias("place", "count"))
    order, number = F.floor(F.col("place") / len(filters)).cast("int"), F.col("place") % len(filters)
    rows = rows.select("part", "shares", F.get(F.lit(names), order).alias("filter_order"), (number + 1).cast("int").alias("step"), "count.*")
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    return rows.withColumn("shapley", F.get("shares", F.instr(F.lit("".join(filters)), letter) - 1)).drop("shares")


def filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """For each language, what five text filters remove in each of their 120 orders, and each filter's share over all orders."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    return fold_orders(failure_sets(docs, spark.read.parquet(f"{root}/labels.parquet")))


FILTER_AUDIT_SQL = r"""
WITH docs AS (
  SELECT d.doc_id, COALESCE(d.lang, '') AS part, COALESCE(d.text, '') AS text,
         COALESCE(l.quality = 1, FALSE) AS good, COALESCE(l.toxic = 1, FALSE) AS toxic
  FROM documents d LEFT JOIN labels l ON l.doc_id = d.doc_id
),
counted AS (
  SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
         length(text) - length(regexp_replace(text, '[A-Z]', '', 'g')) AS capitals,
         COALESCE(doc_id > min(doc_id) OVER (PARTITION BY text), FALSE) AS again
  FROM docs
),
judged AS (
  SELECT part, good, toxic, (CASE WHEN len(words) < 100 THEN 'A' ELSE '' END)
         || (CASE WHEN 100 * len(list_distinct(words)) < 80 * len(words) THEN 'B' ELSE '' END)
         || (CASE WHEN 100 * capitals > 10 * length(text) THEN 'C' ELSE '' END)
         || (CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' ELSE '' END)
         || (CASE WHEN again THEN 'E' ELSE '' END) AS fails
  FROM counted
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (
  SELECT a.x || b.x || c.x || d.x || e.x AS filter_order
  FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
),
steps AS (
  SELECT filter_order, step, substr(filter_order, step, 1) AS f, substr(filter_order, 1, step - 1) AS before
  FROM orders, (SELECT unnest([1, 2, 3, 4, 5]) AS step)
),
outcomes AS (
  SELECT j.part, s.filter_order, s.step, s.f, j.good, j.toxic, j.fails = s.f AS only_this,
         contains(j.fails, s.f) AS failing,
         s.before <> '' AND regexp_matches(j.fails, '[' || s.before || '_]') AS gone
  FROM judged j, steps s
),
counts AS (
  SELECT part, filter_order, step, f,
         count(*) FILTER (NOT failing AND NOT gone) AS kept, count(*) FILTER (failing AND NOT gone) AS removed,
         count(*) FILTER (failing AND gone) AS redundant, count(*) FILTER (only_this) AS unique_fails,
         count(*) FILTER (failing AND NOT gone AND good) AS good_lost,
         count(*) FILTER (failing AND NOT gone AND toxic) AS toxic_lost
  FROM outcomes GROUP BY ALL
)
SELECT part, filter_order, CAST(step AS INTEGER) AS step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       CAST(sum(removed) OVER (PARTITION BY part, f) AS BIGINT) AS shapley
FROM counts
"""
