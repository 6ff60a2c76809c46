"""Score texts with a bigram model whose pair counts live in a log-frequency Bloom filter.

Learning: every word and word pair belongs to a bucket, and no task holds the counts of all.  Tasks send
the distinct words and pairs of many texts to their buckets.  A bucket keeps exact word counts.  It rounds
its pairs' counts down to a few steps and keeps them in its part of the filter, which is as large as
its pairs need.  The part holds a pair once for each step up to its own, so probing step after step until
one is missing gives the rounded count back.  The parts are a table that can be stored and used again.

Scoring: tasks send the distinct words and pairs of the texts to the same buckets, which look them up.
Where the texts to score hold those to learn from, pairs travel only once: each bucket builds its part of
the filter from the pairs that arrive, the same part as in a stored model, and answers by it.

The counts return to where the texts' tokens are, and pair and word probabilities are mixed there.
Beside the model, each text gets an exact unigram score with additive smoothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm.routing import bucket_count, packed_by_bucket, unpacked
from barforge.llm.words import Words, binary_groups, group_starts, mix, runs, small_blocks
from barforge.session import materialize

BITS_A_KEY = 10
PROBES = 5
#: Counts are rounded down to these steps, a factor of about the square root of two apart.
STEPS = np.unique(np.ceil(2.0 ** (np.arange(120) / 2))).astype(np.int64)
MODEL = "bucket int, pair boolean, buckets int, filter binary, words binary, counts binary, types long, total long"
PAIR_WEIGHT = 0.1
ADDED = 0.1
END = np.uint64(0x5851F42D4C957F2D)
PAIR = np.uint64(0x9FB21C651E98DF25)
#: 48 bits tell pairs apart well enough for a filter that errs more often.
PAIR_BITS = np.uint64(2**48 - 1)
TOKENS_AT_ONCE = 1_500_000
PROBED_AT_ONCE = 100_000
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of each text followed by an end token, and the texts' numbers."""
    words = Words(texts)
    tokens = np.insert(words.hashes(LOWER[words.data]), words.first[1:], END)
    return tokens, np.repeat(np.arange(len(words.counts)), words.counts + 1)


def pairs_of(tokens: np.ndarray) -> np.ndarray:
    """A hash of each token with the one before it; a text's first token follows an end token."""
    return mix(np.concatenate(([END], tokens[:-1])) * PAIR + tokens) & PAIR_BITS


def token_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Tokens, their texts, and the texts' ids and flags, for about TOKENS_AT_ONCE tokens."""
    held, size, texts = [], 0, 0
    for block in small_blocks(batches):
        tokens, owner = text_tokens(block["text"])
        held.append((tokens, owner + texts, block["doc_id"].to_numpy(), block["held_out"].to_numpy(zero_copy_only=False)))
        size, texts = size + len(tokens), texts + len(block)
        if size > TOKENS_AT_ONCE:
            yield tuple(map(np.concatenate, zip(*held)))
            held, size, texts = [], 0, 0
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order and the sum of each one's counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(group_starts(keys))
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def owners(ngrams: np.ndarray, buckets: int) -> np.ndarray:
    return (ngrams % np.uint64(buckets)).astype(np.int32)


def packed_ngrams(ngrams: np.ndarray, pair: bool, buckets: int, uses: np.ndarray | None = None) -> pa.RecordBatch:
    """Sorted words or pairs, with their uses if given: a row for each bucket that owns some.

    The bucket's number tells the remainder, so only quotients are sent; their sorted upper halves
    compress well.
    """
    keys = ngrams // np.uint64(buckets)
    columns = [(keys >> np.uint64(32)).astype(np.uint16 if pair else np.uint32), (keys & np.uint64(2**32 - 1)).astype(np.uint32)]
    columns += [] if uses is None else [uses.astype(np.uint32)]
    batch = packed_by_bucket(owners(ngrams, buckets), columns, ["high", "low", "uses"][: len(columns)])
    return batch.append_column("pair", pa.array(np.full(len(batch), pair)))


def unpacked_ngrams(rows: pa.Table, pair: bool) -> np.ndarray:
    """What tells the n-grams of one bucket apart."""
    high, low = unpacked(rows, {"high": np.uint16 if pair else np.uint32, "low": np.uint32})
    return high.astype(np.uint64) << np.uint64(32) | low


def filter_places(pairs: np.ndarray, step: np.ndarray | int, width: int) -> np.ndarray:
    """The bits that stand for pairs at a step in a filter of `width` bits: a row for each."""
    keys = mix(pairs + np.uint64(1) + np.asarray(step).astype(np.uint64) * PAIR)
    jump = mix(keys) | np.uint64(1)
    turns = np.arange(PROBES, dtype=np.uint64)
    return ((keys[:, None] + turns * jump[:, None]) >> np.uint64(20)).astype(np.int64) % width


def pair_filter(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Packed bits that hold each pair at every step up to its count, BITS_A_KEY for each of these keys."""
    top = np.searchsorted(STEPS, counts, "right")
    bits = np.zeros(-(-max(int(top.sum()) * BITS_A_KEY, 64) // 8) * 8, bool)
    for i in range(0, len(pairs), PROBED_AT_ONCE):
        some = slice(i, i + PROBED_AT_ONCE)
        bits[filter_places(np.repeat(pairs[some], top[some]), runs(top[some]) + 1, len(bits))] = True
    return np.packbits(bits)


def steps_in_filter(pairs: np.ndarray, packed: np.ndarray) -> np.ndarray:
    """The step of each pair's count, from 1 on; 0 for pairs that the filter does not hold."""
    found, bits = np.zeros(len(pairs), np.uint8), np.unpackbits(packed).view(bool)
    for i in range(0, len(pairs), PROBED_AT_ONCE):
        left, step = np.arange(i, min(i + PROBED_AT_ONCE, len(pairs))), 1
        while len(left) and step <= len(STEPS):
            left = left[bits[filter_places(pairs[left], step, len(bits))].all(1)]
            found[left] = step
            step += 1
    return found


def learn(docs: DataFrame, pairs: bool = True) -> DataFrame:
    """The model of the given texts: a row for each bucket's words and, with pairs, one for its part of the filter.

    A null text is empty and has only its end token; columns other than `text` are ignored.  No texts
    give no rows, a model that knows no word.  The table may be written and read again.
    """
    buckets = bucket_count(docs.sparkSession)
    texts = docs.select(F.lit(0).cast("long").alias("doc_id"), "text", F.lit(True).alias("held_out"))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, *_ in token_blocks(batches):
            for pair in (True, False) if pairs else (False,):
                distinct, uses = np.unique(pairs_of(tokens) if pair else tokens, return_counts=True)
                yield packed_ngrams(distinct, pair, buckets, uses)

    def count(group: pa.Table) -> pa.Table:
        pair, (uses,) = group["pair"][0].as_py(), unpacked(group, {"uses": np.uint32})
        ngrams, counts = summed(unpacked_ngrams(group, pair), uses.astype(np.int64))
        kept = {"filter": [pair_filter(ngrams, counts).tobytes() if pair else None]}
        kept |= {"words": [None if pair else ngrams.tobytes()], "counts": [None if pair else counts.tobytes()]}
        sums = {"types": [0 if pair else len(ngrams)], "total": [0 if pair else int(counts.sum())]}
        table = pa.table({"bucket": group["bucket"][:1], "pair": [pair], "buckets": pa.array([buckets], pa.int32()), **kept, **sums})
        return table.cast(pa.schema([(n, pa.binary() if n in kept else table.schema.field(n).type) for n in table.column_names]))

    packed = texts.mapInArrow(gather, "bucket int, high binary, low binary, uses binary, pair boolean")
    return packed.groupBy("bucket", "pair").applyInArrow(count, MODEL)


TEXT = np.dtype([("doc_id", "i8"), ("held_out", "?"), ("tokens", "i8")])
#: Columns of the row that carries a chunk's own tokens: distinct words, each token's word, the texts.
OWN = ["words", "places", "texts"]


def chunks_and_probes(texts: DataFrame, buckets: int, learning: bool) -> DataFrame:
    """For each chunk of texts a row with its tokens, and rows with its distinct n-grams for their buckets.

    When learning, pairs carry their uses in texts that are not held out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        names = ["bucket", "high", "low", "pair", "chunk", "uses", *OWN]
        for tokens, owner, ids, held_out in token_blocks(batches):
            chunk += 1
            for pair, ngrams in ((True, pairs_of(tokens)), (False, tokens)):
                distinct, place = np.unique(ngrams, return_inverse=True)
                uses = np.bincount(place, ~held_out[owner]) if learning and pair else None
                batch = packed_ngrams(distinct, pair, buckets, uses)
                batch = batch.append_column("chunk", pa.array(np.full(len(batch), chunk)))
                for name in OWN if uses is not None else ["uses", *OWN]:
                    batch = batch.append_column(name, pa.nulls(len(batch), pa.binary()))
                yield batch.select(names)
            order = np.argsort(-np.bincount(place), kind="stable")
            rank = np.empty(len(order), np.uint32)
            rank[order] = np.arange(len(order))
            words, about = distinct[order], np.zeros(len(ids), TEXT)
            about["doc_id"], about["held_out"], about["tokens"] = ids, held_out, np.bincount(owner, minlength=len(ids))
            # frequent words have small numbers: with like bytes side by side they compress well
            places = np.ascontiguousarray(rank[place].view(np.uint8).reshape(-1, 4).T)
            home = int(mix(np.array([chunk], np.uint64))[0]) % buckets
            own = [pa.array([x], pa.binary()) for x in (words.tobytes(), pa.compress(places.tobytes(), "zstd", asbytes=True), about.tobytes())]
            none = pa.nulls(1, pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([home], pa.int32()), none, none, pa.array([False]), pa.array([chunk]), none, *own], names=names)

    return texts.mapInArrow(run, "bucket int, high binary, low binary, pair boolean, chunk long, uses binary, words binary, places binary, texts binary")


def look_up(rows: pa.Table, model: pa.Table) -> pa.Table:
    """Replace the n-grams that chunks sent to a bucket by their counts, or steps for pairs; pass chunks on."""
    sent = rows.filter(pc.is_valid(rows["low"]))
    own = rows.filter(pc.is_null(rows["low"]))
    found = pa.nulls(0, pa.binary())
    if len(sent):
        pair = sent["pair"][0].as_py()
        ngrams = unpacked_ngrams(sent, pair)
        if pair:
            if sent["uses"].null_count:
                (part,) = unpacked(model, {"filter": np.uint8})
            else:
                (uses,) = unpacked(sent, {"uses": np.uint32})
                part = pair_filter(*summed(ngrams, uses.astype(np.int64)))
            values = steps_in_filter(ngrams, part) if len(part) else np.zeros(len(ngrams), np.uint8)
        else:
            words, counts = unpacked(model, {"words": np.uint64, "counts": np.int64})
            at = np.searchsorted(words, ngrams)
            known = np.append(words, END)[at] == ngrams
            values = np.where(known, np.append(counts, 0)[at], 0)
        sizes = pc.binary_length(sent["low"]).to_numpy() // 4
        found = binary_groups(values, np.append(0, np.cumsum(sizes)))
    rows = pa.concat_tables([sent, own])
    found = pa.chunked_array([found, pa.nulls(len(own), pa.binary())])
    return rows.select(["bucket", "pair", "chunk", *OWN]).append_column("found", found)


def score(docs: DataFrame, model: DataFrame, training: Column | None = None) -> DataFrame:
    """doc_id, held_out, token counts, the exact unigram score and the model's score of each text.

    model is a table from `learn`.  A null text is empty and has only its end token.  Rows without an
    id are left out, rows that repeat an id are scored each, other columns are ignored, and an empty
    table gives no rows.  With `training`, the rows that the model's words come from, the pair filter
    is built on the way from these rows.
    """
    held_out = F.lit(True) if training is None else ~training
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text", held_out.alias("held_out"))
    learned = model.agg(F.sum("total"), F.sum("types"), F.max("buckets")).first()
    train_tokens, types, buckets = (int(n or 0) for n in learned)
    buckets = buckets or 1
    word_total = train_tokens + ADDED * (types + 1)
    step_counts = np.append(0, STEPS)

    def combine(group: pa.Table) -> pa.Table:
        own = group.filter(pc.is_valid(group["texts"]))
        words, about = unpacked(own, {"words": np.uint64, "texts": TEXT})
        places = pa.decompress(own["places"][0].as_py(), 4 * int(about["tokens"].sum()), "zstd", asbytes=True)
        place = np.ascontiguousarray(np.frombuffer(places, np.uint8).reshape(4, -1).T).view(np.uint32)[:, 0]
        answers = group.filter(pc.is_null(group["texts"]))
        answers = answers.take(pc.sort_indices(answers["bucket"]))

        def found(ngrams: np.ndarray, pair: bool) -> np.ndarray:
            (values,) = unpacked(answers.filter(pc.equal(answers["pair"], pair)), {"found": np.uint8 if pair else np.int64})
            out = np.empty_like(values)
            out[np.lexsort((ngrams, owners(ngrams, buckets)))] = values
            return out

        pairs, pair_place = np.unique(pairs_of(words[place]), return_inverse=True)
        counts = found(words, False)
        owner, n = np.repeat(np.arange(len(about)), about["tokens"]), len(about)
        base, known, counts = np.log10(counts + ADDED)[place], (counts > 0)[place], counts[place]
        before = np.concatenate((counts[-1:], counts[:-1]))  # a chunk ends with an end token
        together = np.minimum(step_counts[found(pairs, True)][pair_place], np.minimum(before, counts))
        mixed = np.log10((1 - PAIR_WEIGHT) * (counts + ADDED) / word_total + PAIR_WEIGHT * together / np.maximum(before, 1))
        base = np.bincount(owner, base, n) - about["tokens"] * (np.log10(word_total) if train_tokens else 0.0)
        return pa.table({
            "doc_id": about["doc_id"], "held_out": about["held_out"], "n_tokens": about["tokens"],
            "n_known": np.bincount(owner[known], minlength=n), "base_score": base, "score": np.bincount(owner, mixed, n),
        })

    sent = chunks_and_probes(texts, buckets, training is not None).groupBy("bucket", "pair").cogroup(model.groupBy("bucket", "pair"))
    answered = sent.applyInArrow(look_up, "bucket int, pair boolean, chunk long, words binary, places binary, texts binary, found binary")
    scored = answered.groupBy("chunk").applyInArrow(combine, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(train_tokens).cast("long"))


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Score all texts by a model of those where `training` holds; see `score` for odd rows."""
    known = F.coalesce(training, F.lit(False))
    words = materialize(learn(docs.where(F.col("doc_id").isNotNull() & known), pairs=False))
    return score(docs, words, known)


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probabilities of all documents under a model of nine tenths of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0)
