"""Remove passages that an earlier document already holds.

Every window of 50 consecutive words gets a Rabin-Karp hash.  Spark sends equal hashes to one
task, which finds the first document of each; in every later document the window is repeated.
Repeated windows that overlap or touch merge into maximal intervals of words, which are cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm.routing import bucket_count, packed_by_bucket, unpacked
from barforge.llm.words import Words, add_columns, binary_groups, group_starts, mix, small_blocks, span_hashes

WIDTH = 50
ANCHOR = 5
WINDOWS_AT_ONCE = 800_000
OTHER_HASH = np.uint64(0xD6E8FEB86659FD93)


def window_anchors(hashes: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """The least hash of the short word spans inside each window.

    Equal windows have equal anchors, and windows next to each other mostly share theirs, so the
    windows of a document go to few places.
    """
    short = min(ANCHOR, width)
    first = np.arange(max(len(hashes) - short + 1, 0))
    least, reach, spans = mix(span_hashes(mix(hashes ^ OTHER_HASH), first, first + short)), 1, width - short + 1
    while 2 * reach <= spans:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    return np.minimum(least[at], least[at + spans - reach]) if len(at) else at.astype(np.uint64)


def later_occurrences(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of windows sorted by document, those that start in an earlier one too, and the first ones."""
    order = np.argsort(hashes, kind="stable")
    opens = group_starts(hashes[order])
    first_doc = docs[order][np.maximum.accumulate(np.where(opens, np.arange(len(order)), 0))]
    return np.sort(order[docs[order] > first_doc]), np.sort(order[opens])


def hashes_by_document(hashes: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
    """A row for each document: its windows' hashes."""
    bounds = np.append(np.flatnonzero(group_starts(docs)), len(docs))
    return pa.RecordBatch.from_arrays(
        [pa.array(docs[bounds[:-1]]), binary_groups(hashes, bounds)], names=["doc_id", "hashes"]
    )


def window_rows(docs: DataFrame, width: int, buckets: int) -> DataFrame:
    """Packed (hash, document) pairs for each bucket, and pairs that are known to be repeats already.

    Of equal windows in the texts that a task holds at once only the first document goes to the
    hash's bucket, so a passage that a third of all documents share stays small there.  The others
    are repeats whatever the rest holds; they travel with their `known` flag set.
    """
    names = ["hashes", "docs"]

    def packed(held: list) -> Iterator[pa.RecordBatch]:
        hashes, routes, docs = (np.concatenate(part) for part in zip(*held))
        order = np.argsort(docs, kind="stable")
        hashes, routes, docs = hashes[order], routes[order], docs[order]
        repeats, firsts = later_occurrences(hashes, docs)
        for rows, known in ((firsts, False), (repeats, True)):
            if len(rows):
                place = docs[rows].astype(np.uint64) if known else routes[rows]
                batch = packed_by_bucket((place % np.uint64(buckets)).astype(np.int32), [hashes[rows], docs[rows]], names)
                yield batch.append_column("known", pa.array(np.full(len(batch), known)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for block in small_blocks(batches):
            words = Words(block["text"])
            plain = words.hashes()
            at, hashes = words.windows(width, plain)
            ids = block["doc_id"].to_numpy(zero_copy_only=False)[np.searchsorted(words.first, at, "right") - 1]
            held.append((hashes, mix(window_anchors(plain, at, width)), ids))
            size += len(at)
            if size > WINDOWS_AT_ONCE:
                yield from packed(held)
                held, size = [], 0
        if size:
            yield from packed(held)

    ready = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    return ready.mapInArrow(run, "bucket int, hashes binary, docs binary, known boolean")


def repeated_windows(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """For each document, packed hashes of its windows that also start in a document with a smaller id."""

    def count(bucket: pa.Table) -> pa.Table:
        known = bucket["known"]
        kinds = {"hashes": np.uint64, "docs": np.int64}
        out = [hashes_by_document(*unpacked(bucket.filter(known), kinds))]
        hashes, ids = unpacked(bucket.filter(pc.invert(known)), kinds)
        order = np.argsort(ids, kind="stable")
        hashes, ids = hashes[order], ids[order]
        repeats, _ = later_occurrences(hashes, ids)
        return pa.Table.from_batches([*out, hashes_by_document(hashes[repeats], ids[repeats])])

    packed = window_rows(docs, width, bucket_count(docs.sparkSession))
    found = packed.groupBy("bucket").applyInArrow(count, "doc_id long, hashes binary")
    return found.groupBy("doc_id").agg(F.collect_list("hashes").alias("repeated"))


def remove_shared_passages(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """docs with every word cut that lies in a window which an earlier document has as well.

    `text` becomes what is left, with the white space as it was; new columns are n_words,
    n_removed and `removed`, the cut intervals as word positions (start, stop).  All windows are
    judged on the given texts.  Documents are ordered by doc_id: rows with a null id, and equal ids,
    never count as earlier, and rows without an id stay whole.  A null text stays null.  Other
    columns are passed on; a column with a new one's name is replaced.
    """
    repeated = repeated_windows(docs, width).select(F.col("doc_id").alias("_earlier_id"), F.col("repeated").alias("_earlier"))
    joined = docs.join(repeated, docs["doc_id"].cast("long") == F.col("_earlier_id"), "left").drop("_earlier_id")

    def make(block: pa.RecordBatch) -> list:
        words = Words(block["text"])
        texts, cuts, removed = block["text"].to_pylist(), [[] for _ in range(len(block))], np.zeros(len(block), np.int64)
        touched = np.flatnonzero(block["_earlier"].is_valid().to_numpy(zero_copy_only=False))
        hashes = words.hashes() if len(touched) else None
        for i in touched.tolist():
            first, n = words.first[i], words.counts[i]
            at = np.arange(n - width + 1)
            own = mix(span_hashes(hashes[first : first + n], at, at + width))
            gone = at[np.isin(own, np.frombuffer(b"".join(block["_earlier"][i].as_py()), np.uint64))]
            steps = np.zeros(n + 2, np.int64)
            np.add.at(steps, gone + 1, 1)
            np.add.at(steps, gone + width + 1, -1)
            edges = np.flatnonzero(np.diff(np.cumsum(steps) > 0))
            cuts[i] = [{"start": a, "stop": b} for a, b in edges.reshape(-1, 2).tolist()]
            texts[i], removed[i] = without(words, i, edges.reshape(-1, 2)), np.diff(edges.reshape(-1, 2)).sum()
        return [texts, words.counts, removed, cuts]

    schema = "text string, n_words long, n_removed long, removed array<struct<start:int,stop:int>>"
    return add_columns(joined, make, schema).drop("_earlier")


def without(words: Words, text: int, intervals: np.ndarray) -> str:
    """The text without the words of the intervals, each cut with the white space after it."""
    first, last = words.first[text], words.first[text + 1]
    begin, end = words.bounds[text], words.bounds[text + 1]
    starts = np.append(words.starts[first:last], end)
    parts, at = [], begin
    for a, b in intervals.tolist():
        parts.append(words.data[at : starts[a]].tobytes())
        at = starts[b]
    parts.append(words.data[at:end].tobytes())
    return b"".join(parts).decode()


def passage_removals(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document once passages that earlier documents hold are gone, as a digest."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    plain = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_shared_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(plain, 256).alias("kept_sha256"))
