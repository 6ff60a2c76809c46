"""Cut a corpus into shards of equal bytes with a k-d tree over document metadata.

Every document is a point: its language, its source and the size of its text.  Each dimension is
measured in shares of the corpus's bytes, so that widths compare: half the bytes lie below 0.5.  A
node that still stands for several shards is split along its widest dimension at the weighted median
(or the fraction that its shards need), found from distributed histograms that grow finer only around
the cut.  Equal texts share one point and stay together: groups of them that a cut could not spare
are put into shards first, and the tree fills the room that is left.  Only a group that fits into no
shard is split.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barforge.llm.ranks import running_total
from barforge.session import materialize

SHARDS = 24
ROW_BYTES = 8
DIMENSIONS = ("at_lang", "at_source", "at_size")
#: A sort key holds 12 bits of the dimension, 24 of the text's hash and 24 of the row's own.
DIGIT = 12
DIGITS = 5
TEXT_DIGITS = 3
TOLERANCE = 0.002
GROUP_TOLERANCE = 0.005


@dataclass
class Node:
    """A part of the corpus for the shards first .. first + shards - 1."""

    first: int
    shards: int
    dimension: str = ""
    cut: int = 0
    children: list[Node] = field(default_factory=list)

    def leaves(self) -> list[Node]:
        return [leaf for child in self.children for leaf in child.leaves()] if self.children else [self]

    def half(self, room: list[float]) -> float:
        """The share of the node's bytes that belongs into the first half of its shards."""
        here = room[self.first : self.first + self.shards]
        return sum(here[: self.shards // 2]) / sum(here) if sum(here) else 0.5

    def place(self) -> Column:
        """The first shard of the leaf that a row belongs to."""
        if not self.children:
            return F.lit(self.first)
        return F.when(sort_key(F.col(self.dimension)) < self.cut, self.children[0].place()).otherwise(self.children[1].place())


def sort_key(at: Column) -> Column:
    """Rows by dimension, then with equal texts side by side, then by a hash of their own."""
    return F.shiftleft(at.cast("long"), 48) + F.shiftleft(F.col("text_bits"), 24) + F.col("row_bits")


def by_share(rows: DataFrame, dimension: str) -> DataFrame:
    """Replace the cells of a dimension by the share of bytes up to each one's middle, in 4096 steps."""
    cells = rows.groupBy(dimension).agg(F.sum("size").alias("bytes"))  # at most 4096 rows
    upto, every = F.sum("bytes").over(Window.orderBy(dimension)), F.sum("bytes").over(Window.partitionBy())
    place = F.floor((upto - F.col("bytes") / 2) / every * 4096).cast("int")
    return rows.join(F.broadcast(cells.select(dimension, place.alias("place"))), dimension).drop(dimension).withColumnRenamed("place", dimension)


def points(docs: DataFrame) -> DataFrame:
    """doc_id, size, text_crc32 and each document's place in each dimension.

    A language or source belongs to one of 4096 cells by its checksum, a size by its logarithm.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = materialize(docs.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.struct(*[F.shiftright(F.crc32(F.coalesce(c, F.lit("")).cast("binary")), 20).cast("int").alias(f"at_{c}") for c in ("lang", "source")]).alias("own"),
    ))
    shared = rows.groupBy("text_crc32", "size").agg(F.min("own").alias("own"))
    joined = rows.drop("own").join(shared, ["text_crc32", "size"])
    rows = materialize(joined.select(
        "doc_id", "size", "text_crc32", "own.*", F.least(F.log2("size") * 100, F.lit(4095)).cast("int").alias("at_size"),
        F.shiftrightunsigned(F.xxhash64("text_crc32", "size"), 40).alias("text_bits"),
        F.shiftrightunsigned(F.xxhash64("doc_id"), 40).alias("row_bits"),
    ))
    for dimension in DIMENSIONS:
        rows = by_share(rows, dimension)
    return rows


def whole_groups(rows: DataFrame, shards: int) -> tuple[list, list[float]]:
    """Large groups of equal texts with a shard for each, and the bytes that every shard has left.

    Fewer than shards / GROUP_TOLERANCE groups can be that large.  The largest comes first, into the
    emptiest shard; one that does not fit there is left to the tree.
    """
    share = (rows.agg(F.sum("size")).first()[0] or 0) / shards
    groups = rows.groupBy("text_crc32", "size").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    large = groups.where((F.col("bytes") > GROUP_TOLERANCE * share) & (F.col("n") > 1)).collect()
    room, placed = [share] * shards, []
    for group in sorted(large, key=lambda g: (-g["bytes"], g["text_crc32"])):
        emptiest = max(range(shards), key=lambda i: room[i])
        if group["bytes"] <= room[emptiest]:
            room[emptiest] -= group["bytes"]
            placed.append((group["text_crc32"], group["size"], emptiest))
    return placed, room


def split_leaves(rows: DataFrame, root: Node, room: list[float]) -> None:
    """Split every leaf of the tree that stands for more than one shard, by the room in its shards."""
    open_leaves = {leaf.first: leaf for leaf in root.leaves() if leaf.shards > 1}
    placed = rows.withColumn("node", root.place()).where(F.col("node").isin(*open_leaves))
    widths = [(F.max(d) - F.min(d)).alias(d) for d in DIMENSIONS]
    wanted, start, below, share = {}, {}, {}, {}
    for r in placed.groupBy("node").agg(F.sum("size").alias("size"), *widths).collect():
        leaf = open_leaves[r["node"]]
        leaf.dimension = max(DIMENSIONS, key=lambda d: r[d])
        wanted[leaf.first] = r["size"] * leaf.half(room)
        start[leaf.first], below[leaf.first], share[leaf.first] = 0, 0, r["size"] / leaf.shards
    searching = set(wanted)
    for digit in range(1, DIGITS + 1):
        if not searching:
            break
        left = DIGIT * (DIGITS - digit)
        key, node = F.lit(None).cast("long"), F.col("node")
        for first in sorted(searching):
            own = sort_key(F.col(open_leaves[first].dimension))
            inside = (node == first) & (own >= start[first]) & (own < start[first] + (1 << left + DIGIT))
            key = F.when(inside, F.shiftright(own - start[first], left)).otherwise(key)
        found = placed.withColumn("step", key).where("step is not null").groupBy("node", "step").agg(F.sum("size").alias("size"))
        cells: dict[int, list] = {}
        for r in found.collect():  # at most 4096 cells for each of fewer than SHARDS nodes
            cells.setdefault(r["node"], []).append((r["step"], r["size"]))
        for first, steps in cells.items():
            for step, size in sorted(steps):
                if below[first] + size > wanted[first]:
                    break
                below[first] += size
            start[first] += step << left
            tolerance = GROUP_TOLERANCE if digit == TEXT_DIGITS else TOLERANCE
            if size <= tolerance * share[first] or digit == DIGITS:
                if wanted[first] - below[first] > size / 2:  # the cell at the cut goes to the nearer side
                    start[first] += 1 << left
                searching.discard(first)
    for first, leaf in open_leaves.items():
        half = leaf.shards // 2
        leaf.cut = start.get(first, 0)
        leaf.dimension = leaf.dimension or DIMENSIONS[0]
        leaf.children = [Node(first, half), Node(first + half, leaf.shards - half)]


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot, the row's gapless place in its shard.

    size is the text's UTF-8 bytes and ROW_BYTES more.  Null texts are empty, null languages and
    sources count as empty ones.  Shards differ by little more than one document; a table
    with fewer rows than shards leaves some empty.  Rows that repeat an id may share a shard.
    Other columns are ignored.
    """
    rows, root = points(docs), Node(0, shards)
    placed, room = whole_groups(rows, shards)
    whole = docs.sparkSession.createDataFrame(placed, "text_crc32 long, size long, whole int")
    rows = materialize(rows.join(F.broadcast(whole), ["text_crc32", "size"], "left"))
    while any(leaf.shards > 1 for leaf in root.leaves()):
        split_leaves(rows.where("whole is null"), root, room)
    placed = rows.select("doc_id", "size", "text_crc32", "row_bits", F.coalesce("whole", root.place().cast("int")).alias("shard"))
    part = F.shiftright("row_bits", 12).cast("int")
    return running_total(placed, ["shard"], part, ["row_bits", "doc_id", "text_crc32"], F.lit(1), "slot").drop("row_bits")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document, with near equal bytes in each."""
    placed = shard_documents(spark.read.parquet(f"{root}/documents.parquet"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )
