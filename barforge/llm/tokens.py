"""Token ids of whole texts, encoding each distinct word only once.

A byte-level BPE tokenizer with the usual split pattern never joins a character with white space
after it, nor a letter with punctuation after it.  A text may therefore be cut there: the parts'
ids, put one after the other, are the ids of the text.  Corpora repeat their words, so each part
is looked up in a bounded table before the tokenizer is asked.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np

from barforge.llm.words import BYTE_VALUES, IS_SPACE, Words, mix, runs, span_hashes

TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The tokenizer's own marker: one id, the one after all ranks, wherever a text holds it.
MARKER = "<|endoftext|>"
#: Stands between parts that are encoded together.  No part holds it: texts are cut before such a space.
SEPARATOR = "\x01 \x01"


def tokenizer_path(folder: str | None = None) -> str:
    """The rank file of the byte-level tokenizer in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


IS_LETTER = np.zeros(256, bool)
IS_LETTER[[*range(65, 91), *range(97, 123)]] = True
IS_PUNCTUATION = np.zeros(256, bool)
IS_PUNCTUATION[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


def safe_cuts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Byte positions where the texts may be cut.

    These are the texts' starts, white space after anything else, and ASCII punctuation after an
    ASCII letter.  White space outside ASCII also joins with the white space that follows it, so a
    cut needs a character before it that is none; three-byte characters that might be are left
    uncut.  So is the tokenizer's marker.
    """
    opens = np.zeros(len(data), bool)
    opens[1:] = IS_SPACE[data[1:]] & ~IS_SPACE[data[:-1]] | IS_PUNCTUATION[data[1:]] & IS_LETTER[data[:-1]]
    at = np.flatnonzero(opens)
    before = [data[np.maximum(at - i, 0)] for i in (1, 2, 3)]
    two = (before[1] == 0xC2) & ((before[0] == 0x85) | (before[0] == 0xA0))
    three = (before[2] >= 0xE1) & (before[2] <= 0xE3) & (before[1] >= 0x80) & (before[0] >= 0x80)
    opens[at[two | three]] = False
    for found in re.finditer(re.escape(MARKER.encode()), data.tobytes()):
        opens[found.start() + 1 : found.end()] = False
    opens[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    return np.flatnonzero(opens)


class CachedTokenizer:
    """A tokenizer with a table of the parts that it has encoded, emptied when it gets full."""

    def __init__(self, path: str, table_size: int = 500_000):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.separator_id = len(ranks) + 1
        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={MARKER: len(ranks), SEPARATOR: self.separator_id}
        )
        self.known: dict[int, bytes] = {}
        self.table_size = table_size

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and where each text's ids start (one more bound than texts)."""
        starts = safe_cuts(words.data, words.bounds)
        sizes, ids, where = self.encode_parts(words.data, starts)
        n, begin = sizes[where], (np.cumsum(sizes) - sizes)[where]
        ends = np.concatenate(([0], np.cumsum(n)))
        return ids[np.repeat(begin, n) + runs(n)], ends[np.searchsorted(starts, words.bounds)]

    def encode_parts(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of the distinct parts, how many ids each has and all their ids; and which of them each part is."""
        stops = np.append(starts[1:], len(data))
        hashes = mix(span_hashes(BYTE_VALUES[data], starts, stops))
        distinct, first, where = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > self.table_size:
            self.known.clear()
        keys = distinct.tolist()
        new = [i for i, key in enumerate(keys) if key not in self.known]
        if new:
            at, raw = first[new], data.tobytes()
            parts = [raw[a:b] for a, b in zip(starts[at].tolist(), stops[at].tolist())]
            text = (SEPARATOR.encode().join(parts) + SEPARATOR.encode()).decode()
            ids = self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4")
            ends, raw = np.flatnonzero(ids == self.separator_id).tolist(), ids.tobytes()
            for i, a, b in zip(new, [-1, *ends], ends):
                self.known[keys[i]] = raw[4 * a + 4 : 4 * b]
        found = [self.known[key] for key in keys]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        return sizes, np.frombuffer(b"".join(found), "<u4"), where


@lru_cache(maxsize=1)
def cached_tokenizer(path: str) -> CachedTokenizer:
    """One tokenizer for each Python worker, kept from task to task."""
    return CachedTokenizer(path)
