"""Texts of an Arrow column as one flat byte array, so that every word is found and hashed at once.

A word is a run of bytes other than the six ASCII white-space characters; these never occur
inside a longer UTF-8 character.  Hashes are Rabin-Karp polynomials modulo 2**64 over random
values for each byte, so a hash of any span comes from two prefix sums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 2_000_000
BASE = 0x9E3779B97F4A7C15
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all 64 bits (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


@lru_cache(maxsize=2)
def _kept_powers(base: int) -> np.ndarray:
    return _powers(base, BLOCK_BYTES + 1)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; the usual block length is computed once a process."""
    return _kept_powers(base)[:n] if n <= BLOCK_BYTES + 1 else _powers(base, n)


def span_hashes(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash of values[start:stop] for every pair, the same wherever equal values stand."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=sums[1:])
    return (sums[stops] - sums[starts]) * powers(pow(BASE, -1, 2**64), len(values) + 1)[starts]


def group_starts(values: np.ndarray) -> np.ndarray:
    """Which of the sorted values differ from the one before."""
    out = np.ones(len(values), bool)
    out[1:] = values[1:] != values[:-1]
    return out


def runs(counts: np.ndarray) -> np.ndarray:
    """0 .. count-1 for each count, one after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)


def small_blocks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about `limit` bytes of text; a longer text is a slice of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        total, start = 0, 0
        for i, size in enumerate(sizes.tolist()):
            if total + size > limit and i > start:
                yield batch.slice(start, i - start)
                total, start = 0, i
            total += size
        yield batch.slice(start)


class Words:
    """The words of a column of texts; a null text has none.

    data and bounds hold the texts' bytes and where each text starts; starts and stops are the
    words' byte positions, first[i]:first[i+1] the words of text i.
    """

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        self.data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        self.bounds = bounds - bounds[0]
        self.solid = ~IS_SPACE[self.data]
        edges = self.bounds[(self.bounds > 0) & (self.bounds < len(self.data))]
        opens, closes = self.solid.copy(), self.solid.copy()
        opens[1:] &= ~self.solid[:-1]
        opens[edges] = self.solid[edges]
        closes[:-1] &= ~self.solid[1:]
        closes[edges - 1] = self.solid[edges - 1]
        self.starts, self.stops = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.first)

    def owner(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, data: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of each word, of `data` instead of the texts' own bytes if given."""
        return mix(span_hashes(BYTE_VALUES[self.data if data is None else data], self.starts, self.stops))

    def windows(self, width: int, hashes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every `width` consecutive words of one text."""
        hashes = self.hashes() if hashes is None else hashes
        n = np.maximum(self.counts - width + 1, 0)
        at = np.repeat(self.first[:-1], n) + runs(n)
        return at, mix(span_hashes(hashes, at, at + width))

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many of the flagged bytes each text has."""
        sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return np.diff(sums[self.bounds])


def binary_groups(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Arrow binaries holding the bytes of values[bounds[i]:bounds[i + 1]]."""
    values = np.ascontiguousarray(values)
    offsets = (np.asarray(bounds) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def add_columns(df: DataFrame, make: Callable[[pa.RecordBatch], list], schema: str, column: str = "text") -> DataFrame:
    """df with the columns of `schema`, which `make` computes from blocks of rows.

    They replace columns of the same name; all others are passed on unchanged.
    """
    added = StructType.fromDDL(schema)
    kept = [f for f in df.schema.fields if f.name.lower() not in {a.name.lower() for a in added}]
    names = [f.name for f in kept] + added.names
    types = to_arrow_schema(added).types

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in small_blocks(batches, column):
            new = [pa.array(values, kind) for values, kind in zip(make(block), types)]
            yield pa.RecordBatch.from_arrays([block[f.name] for f in kept] + new, names=names)

    return df.mapInArrow(run, StructType([*kept, *added.fields]))
