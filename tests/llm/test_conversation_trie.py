"""The prefix tree of conversations against a dictionary of all prefixes."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from barforge.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, words int"


def made_up_turns() -> list:
    """Invented chat turns: shared starts, equal conversations, gaps, ties, nulls and one long conversation."""
    draw = random.Random(3)
    rows = []
    for c in range(150):
        for t in range(draw.randrange(1, 6)):
            rows.append((c, t, ["user", "assistant"][t % 2], f"say {draw.randrange(2)}  thing" if t < 3 else f"end {c % 7}", 1))
    rows += [(c, t, "user", f"same {t}", 1) for c in range(200, 2700) for t in range(2)]
    rows += [(3000 + c, t, "user", f"turn {t}" if t < 280 else f"turn {c}", 1) for c in range(3) for t in range(290)]
    rows += [(4000, None, None, None, 1), (4001, 0, "", "", 1), (4002, 5, "user", "b", 1), (4002, 5, "user", "a", 1), (4003, 1, "user", "a", 1), (4003, 1, "user", "a", 1)]
    return [*rows, (None, 0, "user", "a", 1), (-5, 0, "user", "say 1  thing", 1)]


def nodes_of(turns: list) -> list:
    listed = defaultdict(list)
    for c, turn, role, text, _ in turns:
        if c is not None:
            listed[c].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(v)) for c, v in listed.items()}
    members, leaves, saved = defaultdict(list), Counter(), Counter()
    for c in sorted(paths):
        for d in range(len(paths[c]) + 1):
            members[paths[c][:d]].append(c)
    children = Counter(p[:-1] for p in members if p)
    for path, ids in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(ids) - 1) * words
    ends = lambda path: ",".join(str(c) for c in members[path] if paths[c] == path)
    return [
        (ids[0], len(p), members[p[:-1]][0] if p else None, len(ids), children[p], leaves[p], saved[p], sha256(ends(p).encode()).hexdigest())
        for p, ids in members.items()
    ]


@pytest.mark.parametrize("ranges", [1, 40])
def test_every_node_against_a_dictionary(spark, ranges):
    turns = made_up_turns()
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = conversation_trie.conversation_tree(spark.createDataFrame(turns, SCHEMA)).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    order = lambda r: (r[1], r[0], r[7])
    assert sorted(map(tuple, found), key=order) == sorted(nodes_of(turns), key=order)


def test_no_turns_and_conversations_without_turns(spark):
    assert conversation_trie.conversation_tree(spark.createDataFrame([], SCHEMA)).isEmpty()
    silent = spark.createDataFrame([(7, bytearray(), []), (9, bytearray(), [])], "conv_id long, turns binary, words array<int>")
    (root,) = conversation_trie.prefix_tree(silent).collect()
    assert tuple(root) == (7, 0, None, 2, 0, 1, 0, sha256(b"7,9").hexdigest())
