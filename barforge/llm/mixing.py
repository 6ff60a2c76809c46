"""Mix document sources in given proportions on a low-discrepancy schedule.

Each source's documents are shuffled and cut into blocks of equally many words, shorter ones in small
sources.  Slot i of the mix stands at the fractional part of i times the golden ratio.  The blocks that
the sources' targets take divide the unit interval, and the slot takes the next block of the source
it falls into.  Any stretch of the mix thus holds the sources close to their targets.  A source
that runs out starts again.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barforge.llm.ranks import running_total
from barforge.session import materialize

WEIGHTS = (5, 2, 1)
SHARE_OF_ALL = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 128
LEAST_BLOCKS = 64
WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = 0.6180339887498949
CELLS = 1 << 14
SLOT_BITS = 16
SLOTS_A_PART = 1 << SLOT_BITS
STRETCH_BITS = 10


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame) -> DataFrame:
    """source, source_size, place, width (words of a block) and target: how many words the mix shall take from each source.

    Sources in code-point order, null last, weigh 5, 2, 1, 5, ...  They share SHARE_OF_ALL of all
    words by weight; none gets more than MOST_REPEATS times its size, and what is cut off goes to
    the others by weight.  The cut sources are those that reach their limit at the lowest share
    for each unit of weight, so one ordered pass finds the final share.
    """
    every = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("place") % len(WEIGHTS) + 1).cast("int"))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    sources = sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(MOST_REPEATS)))
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "place")
    cut = F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(every) * SHARE_OF_ALL - cut) / left
    sources = sources.withColumn("level", level)
    final = F.min(F.when(F.col("level") <= F.col("most") / F.col("weight"), F.struct("place_by_limit", "level"))).over(every)["level"]
    sources = sources.withColumn("place_by_limit", F.row_number().over(by_limit)).withColumn("final", final)
    width = F.greatest(F.least(F.floor(F.col("source_size") / LEAST_BLOCKS), F.lit(BLOCK_WORDS)), F.lit(1))
    return sources.select("source", "source_size", "place", width.alias("width"), F.least("most", F.col("final") * F.col("weight")).alias("target"))


def schedule(spark: SparkSession, sources: DataFrame) -> DataFrame:
    """slot, source place, and the block and round that the slot takes from the source."""
    taken = sources.where("target > 0").withColumn("slots", F.col("target") / F.col("width"))
    total = taken.agg(F.coalesce(F.sum("slots"), F.lit(0.0))).first()[0]
    upto = F.sum("slots").over(Window.orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)) / (total or 1.0)
    edges = taken.withColumn("upto", upto).withColumn("since", F.coalesce(F.lag("upto").over(Window.orderBy("place")), F.lit(0.0)))
    # Slots meet the few sources of their cell, so no slot is compared with all sources.
    cell = lambda point: F.least(F.floor(F.col(point) * CELLS), F.lit(CELLS))
    edges = edges.select("place", "since", "upto", F.ceil(F.col("source_size") / F.col("width")).alias("blocks"), F.explode(F.sequence(cell("since"), cell("upto"))).alias("cell"))

    count = math.ceil(total)
    slots = spark.range(0, count, 1, count // (4 * SLOTS_A_PART) + 1).withColumnRenamed("id", "slot")
    part = F.shiftright("slot", SLOT_BITS)
    # the part's own offset first: the product of a large slot number would lose its fraction
    point = (part * (SLOTS_A_PART * GOLDEN % 1) % 1 + F.col("slot") % SLOTS_A_PART * GOLDEN) % 1
    slots = slots.withColumn("part", part.cast("int")).withColumn("point", point).withColumn("cell", cell("point"))
    placed = slots.join(edges, "cell").where("since <= point and point < upto").select("slot", "part", "place", "blocks")
    ranked = running_total(placed, ["place"], F.col("part"), ["slot"], F.lit(1), "rank")
    return ranked.select("slot", "place", (F.col("rank") % F.col("blocks")).alias("block"), F.floor(F.col("rank") / F.col("blocks")).alias("round")).where(
        F.col("round") < MOST_REPEATS
    )


def mix_sources(docs: DataFrame) -> DataFrame:
    """The mix: which words of which document each slot takes.

    One row for each piece of a document in a block and slot that takes the block: doc_id, source,
    size, source_size, target, position (words before the document in its shuffled source), start
    and stop (word positions in the document), slot and round.  Pieces that no slot takes, and
    documents without words, have a null slot.  A null text has no words, a null source is a source
    of its own, and rows that repeat an id are documents of their own.  The shuffle depends on
    doc_id alone, so reruns agree.  Other columns are ignored.
    """
    sized = materialize(docs.select("doc_id", "source", word_count("text").alias("size")))
    sources = materialize(source_targets(sized))
    order = F.xxhash64("doc_id")
    placed = sized.withColumn("shuffled", order)
    placed = running_total(placed, ["source"], F.shiftrightunsigned("shuffled", 52).cast("int"), ["shuffled", "doc_id", "size"], F.col("size"), "position")
    placed = placed.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "shuffled")
    last = F.col("position") + F.greatest("size", F.lit(1)) - 1
    blocks = placed.withColumn("block", F.explode(F.sequence(F.floor(F.col("position") / F.col("width")), F.floor(last / F.col("width")))))
    start = F.greatest(F.col("block") * F.col("width") - F.col("position"), F.lit(0))
    stop = F.least((F.col("block") + 1) * F.col("width") - F.col("position"), "size")
    pieces = blocks.withColumn("start", start).withColumn("stop", stop)
    return pieces.join(schedule(docs.sparkSession, sources), ["place", "block"], "left").drop("place", "block", "width")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """docs in the order of the mix: a row for each round that takes some of a document's words.

    Documents taken in part keep the words taken, joined by single spaces.  Each partition holds whole
    stretches of the schedule in its order, so whatever reads or packs a part of the mix
    finds the sources near their shares.  Needs unique ids; rows without one are left out, as are
    documents without words.  An empty table gives an empty one.
    """
    taken = mix_sources(docs).where("slot is not null and stop > start").groupBy("doc_id", F.col("round").alias("_round")).agg(
        F.min("start").alias("_start"), F.max("stop").alias("_stop"), F.max("size").alias("_size"), F.min("slot").alias("_slot")
    )
    words = F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.col("_start").cast("int") + 1, (F.col("_stop") - F.col("_start")).cast("int"))
    text = F.when(F.col("_stop") - F.col("_start") == F.col("_size"), F.col("text")).otherwise(F.array_join(words, " "))
    joined = docs.join(taken, "doc_id").withColumn("text", text)
    return joined.repartition(F.shiftright("_slot", STRETCH_BITS)).sortWithinPartitions("_slot", "doc_id").select(docs.columns)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from each document, next to its source's target."""
    mix = mix_sources(spark.read.parquet(f"{root}/documents.parquet"))
    words = F.when(F.col("slot").isNotNull(), F.col("stop") - F.col("start")).otherwise(0)
    rows = mix.groupBy("doc_id", "source", "position", "size", "source_size", "target").agg(F.sum(words).cast("long").alias("taken"))
    return rows.select("doc_id", "source", "size", "source_size", "target", "taken")
