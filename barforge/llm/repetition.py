"""Find documents that repeat themselves, from a suffix array over their words.

Neighbours in the suffix array share the longest common prefixes.  A suffix's longer prefix with a
neighbour is its longest match elsewhere in the document; together these matches are the
maximal repeated passages.  A document fails when such passages cover too much of it or one is
too long.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm.words import BASE, BYTE_VALUES, Words, add_columns, group_starts, mix, span_hashes

WINDOW = 5
MIN_WORDS = 10
#: Repeated passages of ten words or more are rarely chance or idiom.  A tenth of a text is the usual limit for them.
PASSAGE = 10
MOST_COVERED = 0.1
LONGEST_REPEAT = 50
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, covered_share double, longest_repeat long"


def suffix_matches(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each word, how many words from there on also stand elsewhere in the same text.

    words: a value for each word; owner: its text, in ascending order.  The suffix array is built
    by doubling, on the suffixes that are not yet told apart; common prefixes of neighbours come
    from the ranks of each doubling, longest first.
    """
    n = len(words)
    if not n:
        return np.zeros(0, np.int64)
    keys = mix(words + owner.astype(np.uint64) * np.uint64(BASE))
    ends = np.searchsorted(owner, owner, "right")
    order = np.argsort(keys, kind="stable")
    new = group_starts(keys[order])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    alone = new & np.append(new[1:], True)
    active, width, levels = order[~alone], 1, []
    while len(active):
        levels.append((width, rank.astype(np.int32)))
        after = active + width
        second = np.where(after < ends[active], rank[np.minimum(after, n - 1)], -1)
        key = rank[active] * (n + 1) + second + 1
        order = np.argsort(key, kind="stable")
        active, key = active[order], key[order]
        old = rank[active]
        place = np.arange(len(active))
        new = group_starts(key)
        of_old = group_starts(old)
        rank[active] = old + np.maximum.accumulate(np.where(new, place, 0)) - np.maximum.accumulate(np.where(of_old, place, 0))
        active = active[~(new & np.append(new[1:], True))]
        width *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    left, right = suffixes[:-1].copy(), suffixes[1:].copy()
    pairs = np.flatnonzero(keys[left] == keys[right])
    left, right = left[pairs], right[pairs]
    common = np.zeros(len(pairs), np.int64)
    for width, ranks in reversed(levels):
        a, b = left + common, right + common
        inside = (a < ends[left]) & (b < ends[right])
        same = inside & (ranks[np.minimum(a, n - 1)] == ranks[np.minimum(b, n - 1)])
        common += width * same
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, left, common)
    np.maximum.at(longest, right, common)
    return longest


def covered(longest: np.ndarray, at_least: int) -> np.ndarray:
    """Which words lie in a repeated passage of `at_least` words or more."""
    start = np.flatnonzero(longest >= at_least)
    steps = np.zeros(len(longest) + 1, np.int64)
    np.add.at(steps, start, 1)
    np.subtract.at(steps, start + longest[start], 1)
    return np.cumsum(steps[:-1]) > 0


def repeated_lines(words: Words) -> np.ndarray:
    """How many lines with a word equal an earlier line of the same text."""
    breaks = np.zeros(len(words.data) + 1, bool)
    breaks[1:] = words.data == 10
    breaks[words.bounds] = True
    starts = np.flatnonzero(breaks)
    starts = starts[starts < len(words.data)]
    stops = np.append(starts[1:], len(words.data))
    text = np.searchsorted(words.bounds, starts, "right") - 1
    filled = np.searchsorted(words.starts, stops) > np.searchsorted(words.starts, starts)
    starts, stops, text = starts[filled], stops[filled], text[filled]
    stops = stops - (words.data[stops - 1] == 10)
    keys = mix(span_hashes(BYTE_VALUES[words.data], starts, stops) + text.astype(np.uint64) * np.uint64(BASE))
    _, first = np.unique(keys, return_index=True)
    lines, distinct = (np.bincount(t, minlength=len(words.counts)) for t in (text, text[first]))
    return lines - distinct


def measure_repetition(docs: DataFrame) -> DataFrame:
    """docs with counts of words, symbols and repeats for each text, replacing columns of these names.

    n_repeat_words counts the words inside repeated passages of five words or more, covered_share is the
    share of words inside those of ten or more, and longest_repeat the length of the longest one.  A null or empty text has zeros everywhere.
    Rows are judged one by one, so equal rows get equal results.
    """

    def make(block: pa.RecordBatch) -> list:
        words = Words(block["text"])
        n, owner = len(words.counts), words.owner()
        longest = suffix_matches(words.hashes(), owner)
        repeats, passages = (np.bincount(owner[covered(longest, least)], minlength=n) for least in (WINDOW, PASSAGE))
        most = np.zeros(n, np.int64)
        np.maximum.at(most, owner, longest)
        letters = words.per_text(words.solid & ((words.data & 0xC0) != 0x80))
        symbols = words.per_text(SYMBOLS[words.data])
        return [words.counts, letters, symbols, repeated_lines(words), repeats, passages / np.maximum(words.counts, 1), most]

    return add_columns(docs, make, MEASURES)


def judge_repetition(measured: DataFrame) -> DataFrame:
    """Adds base_failed, for short texts and texts of repeated word windows, and the verdict `kept`.

    A text that passes the base rule is still dropped if long repeated passages cover more than a tenth of it,
    or if one of them has more than 50 words.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    fine = (F.col("covered_share") <= MOST_COVERED) & (F.col("longest_repeat") <= LONGEST_REPEAT)
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & fine)


def repetition_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat themselves too much, with the counts behind each verdict."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return judge_repetition(measure_repetition(docs)).drop("text")
