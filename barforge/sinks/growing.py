"""A Parquet table that grows by batches, can be read at any time and keeps few files.

Every batch is written as a segment in a folder of its own.  When several segments of one size class
exist, they are merged into one of the next class, so their number grows with the logarithm of the
number of batches.  A list names the segments in use::

    <path>/segments/slot=3/month=2024-05/part-*.parquet
    <path>/segments.json                                  replaced as a whole

A writer that stops half-way leaves the list as it was, so nothing is lost and nothing is counted twice.
Folders of merged segments are written over by later batches, a few changes after they went out
of use.  A reader that opened the table before can therefore finish.
"""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.sources.tables import read_text, write_text

MERGED_AT = 8
UNTOUCHED_FOR = 4


class Segment(NamedTuple):
    """A folder with the rows of some batches; `retired` is the change that put it out of use."""

    slot: int
    level: int
    last_batch: int
    retired: int | None = None


class GrowingTable:
    """Rows of `schema`, in folders by their column `part` and marked with the number of their `batch`.

    With `replaced_by`, a batch replaces all earlier rows that agree with one of its rows in these
    columns.  One writer at a time may add batches, with rising numbers; readers need no care.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, part: str, replaced_by: tuple[str, ...] = ()):
        self.spark, self.path, self.part, self.replaced_by = spark, path.rstrip("/"), part, replaced_by
        self.schema = f"{schema}, batch long"

    def _listed(self) -> tuple[int, list[Segment]]:
        """How often the list of segments has changed, and the segments."""
        found = json.loads(read_text(self.spark, f"{self.path}/segments.json") or '{"change": 0, "segments": []}')
        return found["change"], [Segment(*s) for s in found["segments"]]

    def _write_list(self, change: int, segments: list[Segment]) -> None:
        kept = [s for s in segments if s.retired is None or change - s.retired < UNTOUCHED_FOR]
        write_text(self.spark, f"{self.path}/segments.json", json.dumps({"change": change, "segments": kept}))

    def _write_segment(self, rows: DataFrame, listed: list[Segment]) -> int:
        taken = {s.slot for s in listed}
        slot = next(i for i in range(len(taken) + 1) if i not in taken)
        names = [f.split()[0] for f in self.schema.split(", ")]
        out = rows.select(names).hint("rebalance", self.part)
        out.write.mode("overwrite").option("compression", "zstd").partitionBy(self.part).parquet(f"{self.path}/segments/slot={slot}")
        return slot

    def _rows_of(self, segments: list[Segment]) -> DataFrame:
        if not segments:
            return self.spark.createDataFrame([], self.schema)
        base = f"{self.path}/segments"
        reader = self.spark.read.schema(f"{self.schema}, slot int").option("basePath", base)
        return reader.parquet(*[f"{base}/slot={s.slot}" for s in segments]).drop("slot")

    def _newest_rows(self, rows: DataFrame) -> DataFrame:
        if not self.replaced_by:
            return rows
        newest = F.expr(f"max(batch) over (partition by {', '.join(self.replaced_by)})")
        return rows.withColumn("_newest", newest).where("batch = _newest").drop("_newest")

    def last_batch(self) -> int | None:
        """Number of the newest batch that the table holds."""
        return max((s.last_batch for s in self._listed()[1]), default=None)

    def add(self, rows: DataFrame, batch: int) -> bool:
        """Add a batch; False if the table has it already, so a repeated batch changes nothing."""
        change, segments = self._listed()
        if any(s.last_batch >= batch for s in segments):
            return False
        slot = self._write_segment(rows.withColumn("batch", F.lit(batch).cast("long")), segments)
        change, segments = change + 1, [*segments, Segment(slot, 0, batch)]
        self._write_list(change, segments)
        self._merge(change, segments)
        return True

    def _merge(self, change: int, segments: list[Segment]) -> None:
        """Turn each size class that is full into one segment of the next class."""
        level = 0
        while True:
            old = [s for s in segments if s.level == level and s.retired is None]
            if len(old) < MERGED_AT:
                return
            slot = self._write_segment(self._newest_rows(self._rows_of(old)), segments)
            change += 1
            merged = Segment(slot, level + 1, max(s.last_batch for s in old))
            segments = [s._replace(retired=change) if s in old else s for s in segments] + [merged]
            self._write_list(change, segments)
            level += 1

    def rows_of_batch(self, batch: int) -> DataFrame:
        """The rows that a batch added, as far as none has replaced them since; segments of earlier batches are not opened."""
        later = [s for s in self._listed()[1] if s.retired is None and s.last_batch >= batch]
        return self._newest_rows(self._rows_of(later)).where(F.col("batch") == batch)

    def read(self, parts: list | None = None) -> DataFrame:
        """The table as it is now; with `parts`, only rows from these folders, the others are not opened."""
        rows = self._rows_of([s for s in self._listed()[1] if s.retired is None])
        if parts is not None:
            rows = rows.where(F.col(self.part).isin(parts))
        return self._newest_rows(rows)
