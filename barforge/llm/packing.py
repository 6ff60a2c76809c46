"""Pack tokenized documents into fixed-length training sequences by harmonic classes.

A sequence of capacity C holds exactly k pieces of length C // k.  Every document is cut into
full sequences and a rest; the rest is cut at the largest reciprocal length it reaches until what
is left nearly fills its class or is short.  Each worker then fills the sequences of a class with
a fixed number of pieces, without a shuffle and without looking at other workers.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm.tokens import cached_tokenizer, tokenizer_path
from barforge.llm.words import Words, small_blocks

CAPACITY = 1024
END_ID = 0
SHORT_PIECE = 32
MOST_PADDING = 0.01
PIECES_A_BATCH = 4000

PACKED_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, sequence_length long"
)


def harmonic_cuts(length: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths to cut a rest of `length` < `capacity` tokens into."""
    cuts = []
    while length:
        fit = capacity // length
        if length <= SHORT_PIECE or fit * length >= (1 - MOST_PADDING) * capacity:
            return [*cuts, length]
        cuts.append(capacity // (fit + 1))
        length -= cuts[-1]
    return cuts


class SequenceFiller:
    """Open sequences of one worker, one for each class."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list] = defaultdict(list)
        self.rows: list[tuple] = []

    def add(self, doc_id, start: int, ids: np.ndarray, doc_tokens: int) -> None:
        fit = self.capacity // len(ids)
        pieces = self.open[fit]
        pieces.append((doc_id, start, ids, doc_tokens))
        if len(pieces) == fit:
            self.close(self.open.pop(fit))

    def close(self, pieces: list) -> None:
        total, offset = sum(len(p[2]) for p in pieces), 0
        for doc_id, start, ids, doc_tokens in pieces:
            self.rows.append((doc_id, start, len(ids), ids.tobytes(), doc_tokens, self.next_id, offset, total))
            offset += len(ids)
        self.next_id += 1

    def finish(self) -> None:
        """The pieces of all sequences that stayed open fill shared ones, cut where one is full."""
        pieces, room = [], self.capacity
        for doc_id, start, ids, doc_tokens in [p for fit in sorted(self.open) for p in self.open[fit]]:
            while len(ids):
                part, ids = ids[:room], ids[room:]
                pieces.append((doc_id, start, part, doc_tokens))
                start, room = start + len(part), room - len(part)
                if not room:
                    self.close(pieces)
                    pieces, room = [], self.capacity
        if pieces:
            self.close(pieces)
        self.open.clear()

    def take(self, schema: pa.Schema) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """One row for each piece of a document: its ids and its place in a sequence.

    docs needs doc_id and text; other columns are ignored.  `ids` holds unsigned 32-bit
    little-endian token ids, each document's followed by END_ID; a null text counts as empty, so
    every document has at least that id.  Documents of any length are cut as they come, equal
    rows are packed once each, and an empty table gives no rows.  A sequence id holds the number
    of the partition that made it.
    """
    schema = pa.schema([
        ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("sequence_length", pa.int64()),
    ])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = cached_tokenizer(tokenizer)
        cuts = [np.cumsum([0, *harmonic_cuts(n, capacity)]) for n in range(capacity)]
        filler = SequenceFiller(capacity, TaskContext.get().partitionId() << 36)
        for block in small_blocks(batches):
            ids, bounds = encoder.encode(Words(block["text"]))
            for doc_id, a, b in zip(block["doc_id"].to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                own = np.append(ids[a:b], np.uint32(END_ID))
                full = len(own) // capacity * capacity
                for start in range(0, full, capacity):
                    filler.add(doc_id, start, own[start : start + capacity], len(own))
                ends = (cuts[len(own) - full] + full).tolist()
                for start, stop in zip(ends, ends[1:]):
                    filler.add(doc_id, start, own[start:stop], len(own))
                if len(filler.rows) >= PIECES_A_BATCH:
                    yield filler.take(schema)
        filler.finish()
        if filler.rows:
            yield filler.take(schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PACKED_SCHEMA)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of at most 1024 tokens, with a checksum of each piece's ids."""
    packed = pack_documents(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_path())
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "sequence_length"
    )
