"""A table that grows by batches: few files, nothing lost or doubled by stops, readable at any time."""

from __future__ import annotations

import glob
import os

import pytest

from barforge.sinks import growing

SCHEMA = "name string, amount int, part string"


def batch(spark, number: int):
    """Two made-up rows, one under a name that comes back every third batch."""
    return spark.createDataFrame([(f"n{number % 3}", number, "a"), (f"only{number}", number, "b")], SCHEMA).coalesce(1)


def table(spark, scratch, *replaced_by):
    return growing.GrowingTable(spark, os.path.join(scratch, "table"), SCHEMA, "part", replaced_by)


def test_many_batches_keep_few_files_and_all_rows(spark, scratch):
    grown, most = table(spark, scratch), 0
    for number in range(40):
        assert grown.add(batch(spark, number), number)
        most = max(most, len(glob.glob(os.path.join(scratch, "table", "**", "*.parquet"), recursive=True)))
    assert sorted(r["amount"] for r in grown.read().collect()) == sorted([*range(40)] * 2)
    assert [r["amount"] for r in grown.read(["b"]).where("name = 'only7'").collect()] == [7]
    assert most <= 2 * 3 * growing.MERGED_AT


def test_repeated_batch_changes_nothing(spark, scratch):
    grown = table(spark, scratch)
    assert grown.last_batch() is None and grown.read().isEmpty()
    assert grown.add(batch(spark, 0), 0) and not grown.add(batch(spark, 0), 0)
    assert grown.read().count() == 2 and grown.last_batch() == 0


@pytest.mark.parametrize("stops_at", [1, 2])
def test_stop_before_the_list_is_written_loses_nothing(spark, scratch, monkeypatch, stops_at):
    grown = table(spark, scratch)
    for number in range(growing.MERGED_AT - 1):
        grown.add(batch(spark, number), number)
    written, write = [], growing.write_text

    def stop(*args):
        written.append(args)
        if len(written) == stops_at:  # 1: the batch's own list, 2: the list after its merge
            raise OSError("stopped")
        write(*args)

    monkeypatch.setattr(growing, "write_text", stop)
    last = growing.MERGED_AT - 1
    with pytest.raises(OSError):
        grown.add(batch(spark, last), last)
    monkeypatch.undo()
    assert grown.read().count() == 2 * (last + stops_at - 1)
    assert grown.add(batch(spark, last), last) == (stops_at == 1)
    grown.add(batch(spark, last + 1), last + 1)
    assert sorted(r["amount"] for r in grown.read().collect()) == sorted([*range(last + 2)] * 2)


def test_newer_batch_replaces_rows_of_its_keys(spark, scratch):
    grown = table(spark, scratch, "name")
    for number in range(11):
        grown.add(batch(spark, number), number)
    rows = {r["name"]: r["amount"] for r in grown.read().collect()}
    assert rows == {"n0": 9, "n1": 10, "n2": 8, **{f"only{n}": n for n in range(11)}} and grown.read().count() == 14


def test_reader_finishes_while_batches_are_merged(spark, scratch):
    grown = table(spark, scratch)
    for number in range(growing.MERGED_AT - 1):
        grown.add(batch(spark, number), number)
    before = grown.read()
    for number in range(growing.MERGED_AT - 1, growing.MERGED_AT + 2):
        grown.add(batch(spark, number), number)
    assert before.count() == 2 * (growing.MERGED_AT - 1)
