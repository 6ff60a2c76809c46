"""Exact top-k inner products over vectors that are bucketed by length.

Vectors are sorted by length over all tasks and packed into buckets of similar length.  The
longest bucket gives each query a first lower bound for its k-th best score, and with it the length
that a vector needs to reach it.  Queries travel in blocks, and only to buckets with vectors that
long; each bucket stays in one place.  There the bound becomes a local cosine threshold: a query whose
threshold is over 1 skips the bucket, a high one prunes by the query's strongest coordinate, a low one
by vector length alone.  The exact products of what is left are verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barforge.session import materialize

NEIGHBOURS = 20
BUCKET = 4096
QUERIES_AT_ONCE = 512
#: From this local cosine threshold on, a coordinate prunes more than it costs.
COORDINATE_THRESHOLD = 0.8

PACKED = "bucket long, size int, dims int, longest double, ids binary, vectors binary"


def packed_vectors(vectors: DataFrame, size: int) -> DataFrame:
    """Rows of `size` vectors of one dimension and similar length, the longest first in each.

    A task numbers its rows one after the other.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, number = [], count(TaskContext.get().partitionId() << 32)

        def packed(rows: list) -> pa.RecordBatch:
            ids, dims, values = zip(*rows)
            flat = np.concatenate(values).astype(np.float64).reshape(len(rows), -1)
            columns = [[next(number)], [len(ids)], [dims[0]], [float(np.linalg.norm(flat[0]))], [np.array(ids, np.int64).tobytes()], [flat.tobytes()]]
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.float64(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["bucket", "size", "dims", "longest", "ids", "vectors"])

        for batch in batches:
            lists = batch["values"]
            flat, bounds = lists.values.to_numpy(), lists.offsets.to_numpy()
            for i, (vec_id, dims) in enumerate(zip(batch["vec_id"].to_pylist(), batch["dims"].to_pylist())):
                if held and (held[0][1] != dims or len(held) == size):
                    yield packed(held)
                    held = []
                held.append((vec_id, dims, flat[bounds[i] : bounds[i + 1]]))
        if held:
            yield packed(held)

    order = ["dims", F.col("length").desc(), "vec_id"]
    return vectors.repartitionByRange(*order).sortWithinPartitions(*order).select("vec_id", "dims", "values").mapInArrow(pack, PACKED)


def best_products(queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
    """Query row, id and score of the k best products of each query that reach its least score.

    vectors come longest first.  Ties go to the smaller id; a vector is never its own neighbour.
    """
    lengths, own = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
    # scores are integers: half a unit below the bound leaves room for rounding of the lengths
    with np.errstate(divide="ignore", invalid="ignore"):
        local = np.where(own * lengths[0] > 0, (least - 0.5) / (own * lengths[0]), np.where(least <= 0, -1.0, 2.0))
    open_queries = np.flatnonzero(local <= 1)
    if not len(open_queries):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    by_id = np.argsort(np.argsort(ids, kind="stable"), kind="stable")
    n, found = len(ids), []

    def keep(rows: np.ndarray, columns: np.ndarray) -> None:
        scores = queries[rows] @ vectors[columns].T
        ranked = scores * n + (n - 1 - by_id[columns])
        ranked[(scores < least[rows][:, None]) | (query_ids[rows][:, None] == ids[columns])] = -np.inf
        if len(columns) > k:
            best = np.argpartition(ranked, len(columns) - k, axis=1)[:, -k:]
        else:
            best = np.broadcast_to(np.arange(len(columns)), ranked.shape)
        row, at = np.nonzero(np.isfinite(np.take_along_axis(ranked, best, 1)))
        at = best[row, at]
        found.append((rows[row], ids[columns[at]], np.rint(scores[row, at]).astype(np.int64)))

    sharp = local[open_queries] >= COORDINATE_THRESHOLD
    for q in open_queries[sharp].tolist():
        focus = int(np.argmax(np.abs(queries[q])))
        share = queries[q, focus] / own[q]
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = (least[q] - 0.5) / (own[q] * lengths)
            along = np.clip(vectors[:, focus] / lengths, -1, 1)
            # the largest cosine that a vector with this coordinate can have with the query
            reachable = share * along + np.sqrt(max(1 - share**2, 0) * (1 - along**2))
        near = np.flatnonzero((own[q] * lengths >= least[q] - 0.5) & (reachable >= cosine - 1e-7))
        if len(near):
            keep(np.array([q]), near)
    rest = open_queries[~sharp]
    for at in range(0, len(rest), QUERIES_AT_ONCE // 4):
        rows = rest[at : at + QUERIES_AT_ONCE // 4]
        with np.errstate(divide="ignore", invalid="ignore"):
            shortest = np.nanmin(np.where(own[rows] > 0, (least[rows] - 0.5) / own[rows], -np.inf))
        reach = int(np.searchsorted(-lengths, -shortest, "right"))
        if reach:
            keep(rows, np.arange(reach))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def unpack(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(vectors, np.float64).reshape(len(ids), -1)


def needed_length(queries: np.ndarray, least: np.ndarray) -> float:
    """The length from which on a vector can reach the least score of one of the queries."""
    own = np.linalg.norm(queries, axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        # half a unit below the integer bound, and a little more, leave room for rounding
        need = np.where(own > 0, (least - 0.5) / own, np.where(least <= 0, -np.inf, np.inf))
    return float(need.min()) * (1 - 1e-9)


def nearest_by_product(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """query_id, rank, vec_id and score: each query's k largest inner products with other rows.

    vectors holds vec_id and `values`, an array of whole numbers; products are exact while they
    stay below 2**53 divided by the bucket size.  Only vectors of one dimension are compared.
    Null and empty arrays take no part.  Ties go to the smaller id; rows that share an id are not
    neighbours of each other.  Other columns are ignored, and an empty table gives no rows.
    """
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ready = vectors.where("vec_id is not null and size(values) > 0").select(
        F.col("vec_id").cast("long"), F.size("values").alias("dims"), F.col("values").cast("array<double>"),
        F.aggregate("values", F.lit(0.0), lambda total, x: total + x * x).alias("length"), is_query.alias("is_query"),
    )
    ready = materialize(ready)
    buckets = materialize(packed_vectors(ready, BUCKET))
    queries = packed_vectors(ready.where("is_query"), QUERIES_AT_ONCE)
    seeds = buckets.groupBy("dims").agg(F.max_by(F.struct("ids", "vectors"), F.struct("longest", "size")).alias("seed"))
    seeds = seeds.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))))  # so that no task gets all queries
    # a row for each task that packed vectors, and for each further number of dimensions in it
    stretches = buckets.groupBy(F.shiftright("bucket", 32).alias("task"), "dims").agg(
        F.min("bucket").alias("first"), F.max("bucket").alias("last"), F.max("longest").alias("longest")
    )

    def first_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                ids, own = unpack(r["ids"], r["vectors"])
                others, seed = unpack(r["seed"]["ids"], r["seed"]["vectors"])
                scores = own @ seed.T
                scores[ids[:, None] == others] = -np.inf
                least = np.partition(scores, -k, axis=1)[:, -k] if len(others) > k else np.full(len(ids), -np.inf)
                found = (r["dims"], pa.int32()), (r["ids"], pa.binary()), (r["vectors"], pa.binary()), (least.tobytes(), pa.binary()), (needed_length(own, least), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in found], names=["dims", "query_ids", "queries", "least", "need"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                query_ids, own = unpack(r["query_ids"], r["queries"])
                ids, others = unpack(r["ids"], r["vectors"])
                rows, found, scores = best_products(own, query_ids, np.frombuffer(r["least"], np.float64), ids, others, k)
                yield pa.RecordBatch.from_arrays([query_ids[rows], found, scores], names=["query_id", "vec_id", "score"])

    queries = queries.withColumn("copy", F.pmod(F.xxhash64("bucket"), F.lit(tasks)).cast("int")).select("dims", "copy", "ids", "vectors")
    bounded = queries.join(seeds, ["dims", "copy"]).mapInArrow(first_bounds, "dims int, query_ids binary, queries binary, least binary, need double")
    bounded = bounded.join(F.broadcast(stretches), "dims").where("longest >= need")
    wanted = bounded.select("query_ids", "queries", "least", F.explode(F.sequence("first", "last")).alias("bucket"))
    pairs = wanted.join(buckets.select("bucket", "ids", "vectors"), "bucket")
    products = pairs.select("query_ids", "queries", "least", "ids", "vectors").mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = products.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest others of every twentieth embedding, on a grid of 1/64."""
    table = spark.read.parquet(f"{root}/embeddings.parquet")
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    grid = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    return nearest_by_product(table.where(whole).select("vec_id", grid.alias("values")), F.col("vec_id") % 20 == 0)
