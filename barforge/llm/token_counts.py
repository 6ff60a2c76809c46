"""Keep token counts of documents up to date while the documents are edited.

A counted document carries a segment tree.  Its leaves are stretches of text that a tokenizer
encodes independently, its inner nodes sums of token counts, the root the document's count.  An
edit changes a few leaves: those it touches, and the neighbours whose shared boundary it may have
made unsafe.  Only they are encoded again, and only the sums above them change.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barforge.llm.tokens import MARKER, cached_tokenizer, safe_cuts
from barforge.llm.words import Words, add_columns, group_starts

LEAF_BYTES = 256
TREE = "n_tokens long, leaves array<int>, sums array<long>"


def tree_sums(counts: list[int]) -> list[int]:
    """A heap of sums: the root first, node i above nodes 2i + 1 and 2i + 2, the leaves last."""
    width = 1 << max(len(counts) - 1, 0).bit_length()
    sums = [0] * (width - 1) + counts + [0] * (width - len(counts))
    for i in range(width - 2, -1, -1):
        sums[i] = sums[2 * i + 1] + sums[2 * i + 2]
    return sums


def set_leaf(sums: list[int], leaf: int, count: int) -> None:
    """Change a leaf's count and the sums above it."""
    at = len(sums) // 2 + leaf
    change = count - sums[at]
    while change:
        sums[at] += change
        if not at:
            break
        at = (at - 1) // 2


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """docs with n_tokens and the tree behind it: `leaves`, in characters, and `sums`.

    A null or empty text has no tokens and one empty leaf.  Columns of these names are replaced.
    """

    def make(block: pa.RecordBatch) -> list:
        words = Words(block["text"])
        cuts = safe_cuts(words.data, words.bounds)
        sizes, _, which = cached_tokenizer(tokenizer).encode_parts(words.data, cuts)
        text = np.searchsorted(words.bounds, cuts, "right") - 1
        cell = (cuts - words.bounds[text]) // LEAF_BYTES
        first = np.flatnonzero(group_starts(text) | group_starts(cell))
        tokens = np.add.reduceat(sizes[which], first).tolist() if len(first) else []
        characters = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))
        lengths = np.diff(characters[np.append(cuts[first], len(words.data))]).tolist()
        bounds = np.searchsorted(text[first], np.arange(len(block) + 1)).tolist()
        leaves = [lengths[a:b] or [0] for a, b in zip(bounds, bounds[1:])]
        sums = [tree_sums(tokens[a:b] or [0]) for a, b in zip(bounds, bounds[1:])]
        return [[s[0] for s in sums], leaves, sums]

    return add_columns(docs, make, TREE)


def edit_text(text: str, leaves: list[int], edits: list[dict]) -> tuple[str, list[int], set[int]]:
    """The edited text, its leaves, and which of them have to be encoded again."""
    leaves, changed, limit = list(leaves), set(), len(text)
    for edit in sorted(edits, key=lambda e: (e["start"], e["stop"]), reverse=True):
        start = min(max(edit["start"], 0), limit)
        stop = min(max(edit["stop"], start), limit)
        ends = list(accumulate(leaves))
        last = len(leaves) - 1
        # An edit can complete the tokenizer's marker with text on both sides.
        a = min(bisect_right(ends, max(start - len(MARKER), 0)), last)
        b = max(min(bisect_right(ends, min(stop + len(MARKER) - 1, max(len(text) - 1, 0))), last), a)
        leaves[a] = sum(leaves[a : b + 1]) - (stop - start) + len(edit["replacement"] or "")
        leaves[a + 1 : b + 1] = [0] * (b - a)
        changed.update(range(a, b + 1))
        text, limit = text[:start] + (edit["replacement"] or "") + text[stop:], start
    return text, leaves, changed


def apply_edits(counted: DataFrame, tokenizer: str) -> DataFrame:
    """The edited documents with their new counts and trees, and encoded_chars, how much was encoded.

    counted comes from count_tokens and has `edits`, an array of (start, stop, replacement) in
    characters of the old text.  Positions outside the text are moved to its ends; where edits
    overlap, the one that starts later keeps the overlap.  A null text counts as empty; it stays
    null without edits, as do all rows without them.  A null replacement deletes.
    """

    def make(block: pa.RecordBatch) -> list:
        texts, trees, sums = (block[n].to_pylist() for n in ("text", "leaves", "sums"))
        encoded, pieces, places = [0] * len(texts), [], []
        for i, edits in enumerate(block["edits"].to_pylist()):
            if not edits:
                continue
            texts[i], trees[i], changed = edit_text(texts[i] or "", trees[i], [e for e in edits if e])
            ends = list(accumulate(trees[i]))
            for leaf in changed:
                pieces.append(texts[i][ends[leaf] - trees[i][leaf] : ends[leaf]])
                places.append((i, leaf))
                encoded[i] += trees[i][leaf]
        words = Words(pa.array(pieces, pa.string()))
        _, bounds = cached_tokenizer(tokenizer).encode(words)
        for (i, leaf), count in zip(places, np.diff(bounds).tolist()):
            set_leaf(sums[i], leaf, count)
        return [texts, [s[0] for s in sums], trees, sums, encoded]

    return add_columns(counted, make, f"text string, {TREE}, encoded_chars long")
