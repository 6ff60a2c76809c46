"""Group documents whose five-word shingles are nearly the same.

Each text gets a ProbMinHash signature: every shingle sends a Poisson process of arrivals, at a
rate that grows with how often the text repeats it, to random registers, and a register keeps the
shingle that arrives first.  A shingle stops once its next arrival is later than every register's.
Two texts agree in a register with the probability Jaccard similarity of their weighted shingles.
Texts that agree in a whole band of registers are candidates; the exact Jaccard similarity of
their shingle sets decides, and linked texts form a class.  Where many texts share a band, each
first meets a few neighbours; what stays in different classes then is compared in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm.words import BASE, Words, add_columns, group_starts, mix, span_hashes
from barforge.session import materialize, store_step

SHINGLE = 5
SIMILARITY = 0.8
BANDS = 25
BAND_ROWS = 5
#: How many texts before it, in a bucket sorted by size, a text is compared with besides the first.
NEIGHBOURS = 16
#: About how many texts of a larger bucket are compared with as many others at once.
BLOCK_TEXTS = 256
ITEMS_AT_ONCE = 8192
OTHER_HASH = np.uint64(0xD6E8FEB86659FD93)


def shingles(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and count of each distinct shingle; a text of fewer words is one shingle."""
    at, found = words.windows(SHINGLE, hashes)
    owner = np.searchsorted(words.first, at, "right") - 1
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))
    found = np.concatenate((found, mix(span_hashes(hashes, words.first[short], words.first[short + 1]))))
    owner = np.concatenate((owner, short))
    order = np.lexsort((found, owner))
    owner, found = owner[order], found[order]
    first = np.flatnonzero(group_starts(owner) | group_starts(found))
    return owner[first], found[first], np.diff(np.append(first, len(found)))


def signatures(owner: np.ndarray, items: np.ndarray, weights: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """ProbMinHash registers of each text: the item that arrives first at each; 0 without items."""
    earliest, kept = np.full(texts * registers, np.inf), np.zeros(texts * registers, np.uint64)
    time, turn = np.zeros(len(items)), 0
    while len(items):
        turn += 1
        drawn = mix(items + np.uint64(turn * BASE % 2**64))
        time = time - np.log(((drawn >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / weights
        place = owner * registers + (mix(drawn) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(earliest, place, time)
        won = earliest[place] == time
        kept[place[won]] = items[won]
        going = time < earliest.reshape(texts, registers).max(1)[owner]
        owner, items, weights, time = owner[going], items[going], weights[going], time[going]
    return kept.reshape(texts, registers)


def sketch_texts(docs: DataFrame) -> DataFrame:
    """doc_id, two hashes of the whole word sequence, the number of distinct shingles and the band keys."""

    def make(block: pa.RecordBatch) -> list:
        words = Words(block["text"])
        hashes = words.hashes()
        ends = words.first[:-1], words.first[1:]
        owner, items, counts = shingles(words, hashes)
        kept = signatures(owner, items, 1 + np.log(counts), len(block), BANDS * BAND_ROWS)
        columns = np.arange(BANDS) * BAND_ROWS
        flat = np.ascontiguousarray(kept).reshape(-1)
        at = (np.arange(len(block))[:, None] * BANDS * BAND_ROWS + columns).reshape(-1)
        keys = mix(span_hashes(flat, at, at + BAND_ROWS).reshape(-1, BANDS) + columns.astype(np.uint64) * np.uint64(BASE))
        bands = pa.ListArray.from_arrays(np.arange(len(block) + 1, dtype=np.int32) * BANDS, keys.reshape(-1).view(np.int64))
        digests = [span_hashes(h, *ends).view(np.int64) for h in (hashes, mix(hashes ^ OTHER_HASH))]
        return [*digests, np.bincount(owner, minlength=len(block)), bands]

    ready = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    return add_columns(ready, make, "digest long, digest2 long, size int, bands array<long>").drop("text").where("size > 0")


def candidate_pairs(texts: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b, of texts that share a band; `close` marks those to look at first.

    Rows are sorted by band key and size over all tasks, so a bucket of any size spreads out.
    Each text meets the first of its bucket and those just before it, if their sizes allow the
    similarity: in buckets of up to NEIGHBOURS + 1 texts these are all pairs.  For larger ones
    see links_between_classes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sizes, ids, heads = (np.zeros(0, np.int64) for _ in range(4))
        for batch in batches:
            old = len(keys)
            keys, sizes, ids = (np.concatenate((a, batch[n].to_numpy())) for a, n in ((keys, "key"), (sizes, "size"), (ids, "doc_id")))
            opens = group_starts(keys)
            opens[:old] = False
            place = np.maximum.accumulate(np.where(opens, np.arange(len(keys)), -1))
            heads = np.where(place >= old, ids[place], np.append(heads, [0])[max(old - 1, 0)])
            n = len(keys)
            later = np.arange(old, n)
            found = [(later, heads[later], np.ones(len(later), bool))]
            for back in range(1, NEIGHBOURS + 1):
                at = later[later >= back]
                at = at[keys[at] == keys[at - back]]
                at = at[sizes[at - back] >= SIMILARITY * sizes[at]]
                found.append((at, ids[at - back], np.full(len(at), back == 1)))
            a, b, close = (np.concatenate(x) for x in zip(*found))
            a = ids[a]
            true = a != b
            yield pa.RecordBatch.from_arrays([np.minimum(a, b)[true], np.maximum(a, b)[true], close[true]], names=["a", "b", "close"])
            keys, sizes, ids, heads = (x[-NEIGHBOURS:] for x in (keys, sizes, ids, heads))

    rows = texts.select("doc_id", F.col("size").cast("long"), F.explode("bands").alias("key"))
    rows = rows.repartitionByRange("key", "size", "doc_id").sortWithinPartitions("key", "size", "doc_id")
    pairs = rows.mapInArrow(run, "a long, b long, close boolean")
    return pairs.groupBy("a", "b").agg(F.max("close").alias("close"))


def shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The distinct shingles of the wanted documents, as 32-bit hashes."""

    def make(block: pa.RecordBatch) -> list:
        words = Words(block["text"])
        owner, items, _ = shingles(words, words.hashes())
        bounds = np.searchsorted(owner, np.arange(len(block) + 1)).astype(np.int32)
        return [pa.ListArray.from_arrays(bounds, (items >> np.uint64(32)).astype(np.uint32).view(np.int32))]

    chosen = docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id", "left_semi")
    return add_columns(chosen, make, "items array<int>").drop("text").dropDuplicates(["doc_id"])


def similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose shingle sets have at least the wanted Jaccard similarity."""
    for name in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("doc_id").alias(name), F.col("items").alias(f"items_{name}")), name)
    common = F.size(F.array_intersect("items_a", "items_b"))
    every = F.size("items_a") + F.size("items_b") - common
    return pairs.where(common >= SIMILARITY * every).select("a", "b")


def common_items(a: tuple[np.ndarray, np.ndarray, int], b: tuple[np.ndarray, np.ndarray, int]) -> np.ndarray:
    """How many items each text of one block shares with each of another; blocks are (text, item, texts)."""
    both, total = np.intersect1d(a[1], b[1]), np.zeros((a[2], b[2]), np.float32)
    for at in range(0, len(both), ITEMS_AT_ONCE):
        part, sides = both[at : at + ITEMS_AT_ONCE], []
        for owner, items, texts in (a, b):
            place = np.minimum(np.searchsorted(part, items), len(part) - 1)
            known = part[place] == items
            side = np.zeros((texts, len(part)), np.float32)
            side[owner[known], place[known]] = 1
            sides.append(side)
        total += sides[0] @ sides[1].T
    return total


def links_between_classes(texts: DataFrame, labels: DataFrame, sets: DataFrame) -> DataFrame:
    """Similar pairs (a, b) that join different classes within buckets of more than NEIGHBOURS + 1 texts.

    The texts outside a bucket's largest class meet all texts of the bucket, block by block.  One
    pair for each two classes leaves a comparison, so a large group of near copies yields few rows.
    """
    rows = texts.select("doc_id", F.explode("bands").alias("key")).join(labels, "doc_id", "left")
    rows = rows.withColumn("class_id", F.coalesce("class_id", "doc_id"))
    classes = rows.groupBy("key", "class_id").agg(F.count("*").alias("n"))
    buckets = classes.groupBy("key").agg(F.sum("n").alias("texts"), F.max_by("class_id", "n").alias("largest"), F.count("*").alias("classes"))
    buckets = buckets.where((F.col("classes") > 1) & (F.col("texts") > NEIGHBOURS + 1))
    part = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("texts") / BLOCK_TEXTS))
    member = F.struct("doc_id", "class_id", "items", (F.col("class_id") != F.col("largest")).alias("outside"))
    blocks = rows.join(buckets, "key").join(sets, "doc_id").groupBy("key", part.alias("part")).agg(F.collect_list(member).alias("members"))
    blocks = materialize(blocks)
    outside = blocks.select("key", F.col("part").alias("outside_part"), F.filter("members", lambda m: m["outside"]).alias("outside")).where("size(outside) > 0")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                sides = []
                for name in ("outside", "members"):
                    ids, classes, items, _ = batch[name][row].values.flatten()
                    sizes = pc.list_value_length(items).to_numpy()
                    block = np.repeat(np.arange(len(ids)), sizes), items.flatten().to_numpy(), len(ids)
                    sides.append((ids.to_numpy(), classes.to_numpy(), sizes, block))
                (a, class_a, size_a, block_a), (b, class_b, size_b, block_b) = sides
                common = common_items(block_a, block_b).astype(np.float64)
                alike = common >= SIMILARITY * (size_a[:, None] + size_b - common)
                i, j = np.nonzero(alike & (class_a[:, None] != class_b))
                _, one = np.unique(np.stack((class_a[i], class_b[j])), axis=1, return_index=True)
                a, b = a[i[one]], b[j[one]]
                yield pa.RecordBatch.from_arrays([np.minimum(a, b), np.maximum(a, b)], names=["a", "b"])

    meetings = outside.join(blocks, "key").repartition("key", "outside_part", "part")
    return meetings.select("outside", "members").mapInArrow(compare, "a long, b long")


def linked_classes(links: DataFrame) -> DataFrame:
    """doc_id and class_id, the smallest id that the links lead to, for every document with a link.

    All joins merge sorted sides, so no step brings a table to the driver to broadcast it.
    """
    both = store_step(links.union(links.select("b", "a")).toDF("doc_id", "other").distinct())
    labels = store_step(both.groupBy("doc_id").agg(F.least("doc_id", F.min("other")).alias("class_id")))
    while True:
        near = both.hint("merge").join(labels.select(F.col("doc_id").alias("other"), "class_id"), "other")
        least = near.groupBy("doc_id").agg(F.min("class_id").alias("near_id"))
        least = labels.hint("merge").join(least, "doc_id").select("doc_id", F.col("class_id").alias("old_id"), F.least("class_id", "near_id").alias("step_id"))
        ahead = labels.select(F.col("doc_id").alias("step_id"), F.col("class_id").alias("ahead_id"))
        new = store_step(least.hint("merge").join(ahead, "step_id").select("doc_id", F.col("ahead_id").alias("class_id"), (F.col("ahead_id") < F.col("old_id")).alias("moved")))
        labels = new.drop("moved")
        if new.where("moved").isEmpty():
            return labels


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """doc_id, text_id and class_id for each document.

    text_id is the smallest id with the same words, class_id the smallest id in the class of near
    duplicates; both are the document's own id when it stands alone, as texts without words
    always do.  Only distinct texts are compared.  Rows without an id are left out; rows that
    repeat an id give one row.  Other columns are ignored.
    """
    sketches = materialize(sketch_texts(docs))
    first = sketches.groupBy("digest", "digest2").agg(F.min("doc_id").alias("text_id"))
    copies = sketches.join(first, ["digest", "digest2"])
    distinct = materialize(copies.where("doc_id = text_id").dropDuplicates(["doc_id"]))
    pairs = materialize(candidate_pairs(distinct))
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = materialize(shingle_sets(docs, wanted))
    links = materialize(similar_pairs(pairs.where("close"), sets))
    labels = linked_classes(links)
    apart = pairs.where("not close")
    for name in ("a", "b"):
        apart = apart.join(labels.toDF(name, f"class_{name}"), name, "left")
    apart = apart.where("not (class_a <=> class_b) or class_a is null").select("a", "b")
    far = links_between_classes(distinct, labels, sets)
    labels = linked_classes(links.union(similar_pairs(apart, sets)).union(far))
    known = copies.select("doc_id", "text_id").join(labels.withColumnRenamed("doc_id", "text_id"), "text_id", "left")
    ids = docs.where("doc_id is not null").select(F.col("doc_id").cast("long")).distinct()
    return ids.join(known.distinct(), "doc_id", "left").select(
        "doc_id", F.coalesce("text_id", "doc_id").alias("text_id"), F.coalesce("class_id", "text_id", "doc_id").alias("class_id")
    )


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{root}/documents.parquet"))
