"""Find what conversations have in common: a prefix tree over their turns.

Conversations are put in ranges of their turns, so that one task holds each range.  It sorts them turn
by turn; where a turn or anything before it changes, a node of the tree starts, and sums over
the rows from one start to the next describe the nodes of a level.  Only nodes on a range's first and
last conversation can go on in other ranges; these few are put together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.functions.joins import has_at_most
from barforge.llm.words import group_starts
from barforge.session import materialize

KEY_BYTES = 16
RANGE_TURNS = 256
IDS_IN_A_PIECE = 1000
BROADCAST_NODES = 100_000
NO_ENDS = sha256(b"").hexdigest()

NODES = (
    "kind string, node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, words long, ends_sha256 string, ends string"
)
RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def turn_sequences(turns: DataFrame) -> DataFrame:
    """Conversations as (conv_id, turns, words): 16 bytes and a word count for each turn.

    Turns are in the order of `turn`, null first; equal numbers are ordered by role, then by the start of the text.
    A null role or text counts as empty, a repeated row as a turn of its own; rows without conv_id are left
    out.  A text is only hashed and counted, so its length doesn't matter, but all turns of one
    conversation meet in one row of 20 bytes each.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * KEY_BYTES)
    turn = F.struct("turn", role.alias("role"), F.substring(text, 1, 32).alias("start"), key.alias("key"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    listed = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("list"))
    return listed.select("conv_id", F.unhex(F.array_join("list.key", "")).alias("turns"), F.col("list.words").alias("words"))


def grow_levels(ids: np.ndarray, first: np.ndarray, lengths: np.ndarray, keys: np.ndarray, words: np.ndarray):
    """The nodes of one range, level by level, and the last node of each conversation.

    ids are ascending; first and lengths tell where each conversation's turns lie in keys (two numbers each) and words.
    A conversation leaves the matrix of turns after its last one, so a long one widens no other row.
    Nodes are numbered by level and, within it, in the order of their turns.
    """
    rows = np.arange(len(ids))
    node = np.zeros(len(ids), np.int64)
    last = np.zeros(len(ids), np.int64)
    levels = [(np.full(1, -1), ids[:1], np.array([len(ids)]), np.zeros(1, np.int64), np.full(1, -1))]
    count, depth = 1, 0
    while True:
        last[rows] = node
        more = lengths[rows] > depth
        rows, node = rows[more], node[more]
        if not len(rows):
            return levels, last
        at = first[rows] + depth
        order = np.lexsort((keys[at, 1], keys[at, 0], node))
        rows, node, at = rows[order], node[order], at[order]
        changed = group_starts(node) | group_starts(keys[at, 0]) | group_starts(keys[at, 1])
        start = np.flatnonzero(changed)
        members = np.diff(np.append(start, len(rows)))
        levels.append((node[start], np.minimum.reduceat(ids[rows], start), members, words[at[start]], at[start]))
        node = count + np.cumsum(changed) - 1
        count += len(start)
        depth += 1


def edge_nodes(bounds: np.ndarray, parents: np.ndarray) -> np.ndarray:
    """Which nodes may go on in a neighbouring range: those on the path of its first and of its last row."""
    shared = np.zeros(len(parents), bool)
    for side in (0, -1):
        node = -1
        for start, stop in zip(bounds[:-1], bounds[1:]):
            following = start if side == 0 else stop - 1
            if parents[following] != node:
                break
            node = following
            shared[node] = True
    return shared


def add_up(values: np.ndarray, parents: np.ndarray, bounds: np.ndarray, passed_on: np.ndarray) -> np.ndarray:
    """Each node's value plus those of all nodes below it that are passed on."""
    total = values.copy()
    for start, stop in zip(bounds[-2:0:-1], bounds[:1:-1]):
        level = np.arange(start, stop)[passed_on[start:stop]]
        np.add.at(total, parents[level], total[level])
    return total


def digest_of_ids(ids: np.ndarray) -> str:
    return sha256(",".join(map(str, ids.tolist())).encode()).hexdigest()


def range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of one range: finished ones, parts of shared ones, and pieces of the lists of ids that end at these."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches).sort_by("conv_id")
    ids = table["conv_id"].to_numpy()
    raw = table["turns"].combine_chunks().cast(pa.large_binary())
    lengths = pa.compute.binary_length(raw).to_numpy() // KEY_BYTES
    first = np.cumsum(lengths) - lengths
    text = b"".join(raw.to_pylist())
    keys = np.frombuffer(text, ">u8").reshape(-1, 2).astype(np.uint64)
    words = table["words"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64)

    levels, last = grow_levels(ids, first, lengths, keys, words)
    bounds = np.cumsum([0, *[len(level[0]) for level in levels]])
    parents, smallest, members, own_words, at = (np.concatenate(part) for part in zip(*levels))
    depth = np.repeat(np.arange(len(levels)), np.diff(bounds))
    shared = edge_nodes(bounds, parents)
    whole = ~shared
    inner = whole & (parents >= 0)
    children = np.bincount(parents[inner], minlength=len(parents))
    leaves = add_up(((children == 0) & whole).astype(np.int64), parents, bounds, whole)
    saved = add_up(np.where(whole, (members - 1) * own_words, 0), parents, bounds, whole)

    path = {-1: b""}
    for node in np.flatnonzero(shared).tolist():
        turn = text[at[node] * KEY_BYTES : (at[node] + 1) * KEY_BYTES] if at[node] >= 0 else b"root"
        path[node] = blake2b(path[int(parents[node])] + turn, digest_size=KEY_BYTES).digest()

    ends = np.full(len(parents), NO_ENDS, object)
    pieces = []
    order = np.argsort(last, kind="stable")
    starts = np.append(np.flatnonzero(group_starts(last[order])), len(order))
    for start, stop in zip(starts[:-1].tolist(), starts[1:].tolist()):
        node, ended = int(last[order[start]]), ids[order[start:stop]]
        if not shared[node]:
            ends[node] = digest_of_ids(ended)
            continue
        for i in range(0, len(ended), IDS_IN_A_PIECE):
            piece = ended[i : i + IDS_IN_A_PIECE]
            pieces.append({"kind": "ends", "node": path[node], "conv_id": int(piece[0]), "ends": ",".join(map(str, piece.tolist()))})

    under_shared = whole & shared[parents]
    kinds = np.where(shared, "shared", np.where(under_shared, "below", "whole"))
    schema = pa.schema([(f.split()[0], {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}[f.split()[1]]) for f in NODES.split(", ")])
    columns = {
        "kind": kinds, "node": [path.get(i) if s else None for i, s in enumerate(shared.tolist())],
        "parent": [path[p] if k != "whole" and p >= 0 else None for p, k in zip(parents.tolist(), kinds.tolist())],
        "depth": depth, "conv_id": smallest, "parent_conv_id": smallest[parents], "n_convs": members, "n_children": children,
        "n_leaves": leaves, "saved_tokens": saved, "words": own_words, "ends_sha256": ends, "ends": [None] * len(parents),
    }
    yield from pa.table(columns, schema).to_batches(max_chunksize=50_000)
    yield from pa.Table.from_pylist(pieces, schema).to_batches(max_chunksize=1000)


def joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces, which arrive in order; only the running hash is held."""
    node, running = None, None
    schema = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])
    for batch in batches:
        done = []
        for key, text in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()):
            if key != node:
                if running:
                    done.append((node, running.hexdigest()))
                node, running = key, sha256(text.encode())
            else:
                running.update(b"," + text.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), schema.types)], schema=schema)
    if running:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([running.hexdigest()])], schema=schema)


def finish_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over the tree of shared nodes, which has at most two paths for each range."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches).sort_by("depth")
    names = ["n_children", "n_leaves", "saved_tokens", "words", "n_convs", "conv_id", "depth"]
    children, leaves, saved, words, members, smallest, depth = (table[n].to_numpy().copy() for n in names)
    number = {key: i for i, key in enumerate(table["node"].to_pylist())}
    parents = np.array([number.get(p, -1) for p in table["parent"].to_pylist()])
    bounds = np.append(np.flatnonzero(group_starts(depth)), len(depth))
    children += np.bincount(parents[parents >= 0], minlength=len(parents))
    everything = np.ones(len(parents), bool)
    leaves = add_up(leaves + (children == 0), parents, bounds, everything)
    saved = add_up(saved + (members - 1) * words, parents, bounds, everything)
    of_parent = pa.array(smallest[parents], mask=parents < 0)
    yield pa.RecordBatch.from_arrays(
        [table["node"].combine_chunks(), *[pa.array(a.astype(np.int64)) for a in (smallest, depth)], of_parent,
         *[pa.array(a.astype(np.int64)) for a in (members, children, leaves, saved)]],
        names=["node", *RESULT[:-1]],
    )


def prefix_tree(sequences: DataFrame) -> DataFrame:
    """The nodes of the prefix tree over conversations given as :func:`turn_sequences` gives them.

    A node stands for a distinct run of first turns, the root for none; its members are the
    conversations that start with it.  conv_id is the smallest member, parent_conv_id the
    parent's (root: null), ends_sha256 the SHA-256 of the comma-joined ids of the members that end there.
    n_leaves and saved_tokens cover the node and all below it: nodes without children, and the
    words of a node's last turn times its members but one.  conv_id must be unique.  Equal conversations
    of any number are spread over ranges.  Different ones that agree in their first 256 turns
    share a range.  A conversation without turns belongs to the root; an empty table has no nodes.
    """
    span = KEY_BYTES * RANGE_TURNS
    longer = F.length("turns") > span
    ranged = sequences.select("conv_id", "turns", "words").repartitionByRange(
        F.substring("turns", 1, span), longer, F.when(longer, 0).otherwise(F.col("conv_id"))
    )
    nodes = materialize(ranged.mapInArrow(range_nodes, NODES))

    parts = nodes.where("kind = 'shared'").groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("words").alias("words"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    )
    sums = "node binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
    shared = materialize(parts.coalesce(1).mapInArrow(finish_shared, sums))
    pieces = nodes.where("kind = 'ends'").select("node", "conv_id", "ends").repartition("node").sortWithinPartitions("node", "conv_id")
    ends = pieces.select("node", "ends").mapInArrow(joined_digests, "node binary, ends_sha256 string")
    top = shared.join(ends, "node", "left").fillna(NO_ENDS, ["ends_sha256"])

    parent = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("_parent_conv_id"))
    parent = F.broadcast(parent) if has_at_most(parent, BROADCAST_NODES) else parent
    below = nodes.where("kind = 'below'").join(parent, "parent").withColumn("parent_conv_id", F.col("_parent_conv_id"))
    return nodes.where("kind = 'whole'").select(RESULT).union(below.select(RESULT)).union(top.select(RESULT))


def conversation_tree(turns: DataFrame) -> DataFrame:
    """:func:`prefix_tree` of a table of turns (conv_id, turn, role, text)."""
    return prefix_tree(turn_sequences(turns))
