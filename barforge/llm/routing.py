"""Send values from many texts to the task that owns their hash, packed into few rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from barforge.llm.words import binary_groups, group_starts


def bucket_count(spark: SparkSession) -> int:
    """A few buckets for each shuffle partition, so a bucket's size follows how the session is sized."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def packed_by_bucket(buckets: np.ndarray, columns: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    """A row for each bucket that occurs: its number and, for each column, the values' bytes in order."""
    order = np.argsort(buckets, kind="stable")
    buckets = buckets[order]
    bounds = np.append(np.flatnonzero(group_starts(buckets)), len(buckets))
    packed = [binary_groups(c[order], bounds) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(buckets[bounds[:-1]].astype(np.int32)), *packed], names=["bucket", *names])


def unpacked(rows: pa.Table, types: dict[str, type]) -> list[np.ndarray]:
    """All values of the packed columns, one array for each."""
    return [np.frombuffer(b"".join(rows[name].to_pylist()), kind) for name, kind in types.items()]
