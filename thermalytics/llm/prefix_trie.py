"""The trie of conversations that begin alike, by vertical bitmaps.

Conversations are numbered within shards of neighbouring ids.  For every turn at
every position a shard keeps the set of conversations that have it there, as bits.
Starting from all of them, the set of a node is intersected with the turns at the
next position: each non-empty result is a child, its set bits are its members, and
those that end there are listed.  Depth-first, only one path is open at a time.

A node's key is a fingerprint of its whole sequence of turns, so the shards' nodes
meet without their texts.  What concerns a whole subtree is summed in the shard of
each node's smallest conversation, which has all nodes above it, and then over shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermalytics.llm.staging import stage

#: Conversations in a shard at most, and turns unless one conversation alone has more.
TOGETHER, TURNS = 1024, 2**16
ROOT = bytes(16)

NODES = ("shard long, place int, node binary, depth int, first long, members long, ending long, ends string, "
         "n_bytes long")
SUMS = ("node binary, shard long, depth int, conv_id long, parent_conv_id long, n_convs long, ends string, "
        "children long, leaves long, saved long")
RESULT = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
          "saved_tokens long, ends_sha256 string")


def shard_nodes(ids: list[int], turns: list[list[bytes]], sizes: list[list[int]]) -> Iterator[tuple]:
    """The nodes of one shard, parents before children: those of NODES from place on.

    ``ids`` ascend; ``turns`` has the fingerprints of each conversation's turns and ``sizes`` their bytes.
    """
    having: dict[tuple[int, bytes], int] = {}
    ended: dict[int, int] = {}
    for i, own in enumerate(turns):
        for at in enumerate(own):
            having[at] = having.get(at, 0) | 1 << i
        ended[len(own)] = ended.get(len(own), 0) | 1 << i
    place, stack = 0, [(ROOT, 0, (1 << len(ids)) - 1)]
    while stack:
        node, depth, members = stack.pop()
        first = (members & -members).bit_length() - 1
        ending = rest = members & ended.get(depth, 0)
        ends = []
        while rest:
            ends.append(ids[(rest & -rest).bit_length() - 1])
            rest &= rest - 1
        yield (place, node, depth, ids[first], members.bit_count(), len(ends), ",".join(map(str, ends)),
               sizes[first][depth - 1] if depth else 0)
        place += 1
        rest = members ^ ending
        while rest:
            turn = turns[(rest & -rest).bit_length() - 1][depth]
            child = rest & having[depth, turn]
            stack.append((xxhash.xxh3_128_digest(node + turn), depth + 1, child))
            rest ^= child


def _shards(batches: Iterator[pd.DataFrame], together: int, most: int) -> Iterator[pd.DataFrame]:
    """Neighbouring conversations in groups of bounded size."""
    held, n_turns = [], 0
    for batch in batches:
        for row in zip(batch["id"].tolist(), batch["turns"], batch["sizes"], strict=True):
            if held and (len(held) == together or n_turns + len(row[1]) > most):
                yield held
                held, n_turns = [], 0
            held.append(row)
            n_turns += len(row[1])
    if held:
        yield held


def _nodes(batches: Iterator[pd.DataFrame], together: int, most: int) -> Iterator[pd.DataFrame]:
    for held in _shards(batches, together, most):
        ids, turns, sizes = map(list, zip(*held, strict=True))
        rows = [(ids[0], *node) for node in shard_nodes(ids, turns, sizes)]
        yield pd.DataFrame(rows, columns=[f.split()[0] for f in NODES.split(", ")])


def _subtree_sums(shard: pd.DataFrame) -> pd.DataFrame:
    """Sums over each node's part of the subtree, counting every node in the shard of its smallest conversation."""
    shard = shard.sort_values("place")
    depth = shard["depth"].tolist()
    own = (shard["first"] == shard["conv_id"]).to_numpy()
    leaves = (own & (shard["all_ending"] == shard["n_convs"]).to_numpy()).astype(np.int64).tolist()
    saved = np.where(own, (shard["n_convs"] - 1) * shard["n_bytes"], 0).tolist()
    children, parent = [0] * len(shard), [-1] * len(shard)
    path: list[int] = []
    for i, d in enumerate(depth):
        del path[d:]
        parent[i] = path[-1] if path else -1
        path.append(i)
    for i in range(len(shard) - 1, 0, -1):
        up = parent[i]
        leaves[up] += leaves[i]
        saved[up] += saved[i]
        children[up] += int(own[i])
    named = shard["conv_id"].to_numpy()
    above = [None if up < 0 else int(named[up]) for up in parent]
    return shard.assign(children=children, leaves=leaves, saved=saved, parent_conv_id=pd.array(above, "Int64"))[
        [f.split()[0] for f in SUMS.split(", ")]]


def _whole_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per node from its shards' rows, which come together and in the order of their ids."""
    key, row, digest = None, [], None

    def finished():
        return *row, digest.hexdigest()

    for batch in batches:
        out = []
        for node, _, depth, conv, parent, n, ends, *sums in batch.itertuples(index=False):
            if node != key:
                if key is not None:
                    out.append(finished())
                key, row, digest = node, [conv, depth, parent, n, 0, 0, 0], hashlib.sha256()
                listed = False
            for i, x in enumerate(sums, 4):
                row[i] += x
            if ends:
                digest.update(("," if listed else "").encode() + ends.encode())
                listed = True
        yield _result(out)
    if key is not None:
        yield _result([finished()])


def _result(rows: list[tuple]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=[f.split()[0] for f in RESULT.split(", ")])
    return out.assign(parent_conv_id=out["parent_conv_id"].astype("Int64"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, *, key: str = "conv_id",
                      turn: str = "turn", role: str = "role", text: str = "text", together: int = TOGETHER,
                      most: int = TURNS) -> DataFrame:
    """One row per distinct beginning of conversations, the empty one included.

    conv_id: its smallest conversation, which together with the depth names the node.
    depth: number of turns.  parent_conv_id: that of the node one turn shorter.
    n_convs: conversations that begin so.  n_children, n_leaves: nodes right below,
    and nodes without any below, itself included.  saved_tokens: bytes of text that
    need not be read again if each shared beginning of the subtree is read once.
    ends_sha256: digest of the ids that end here, ascending and joined by commas.

    Turns go by their number, null first, and equal numbers in a fixed order.  A null
    role or text counts as empty.  ``conversations`` may name further ids that have no
    turns.  Rows with a null key, other columns and repeated ids of ``conversations``
    are ignored; without any conversation the result is empty.  ``together`` and ``most``
    bound the conversations and turns of a shard.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role, text))
    fingerprint = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select(F.col(key).cast("long").alias("id"), F.struct(
        F.col(turn).cast("long").alias("turn"), fingerprint.alias("digest"), F.octet_length(text).cast("long").alias("size")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(key).cast("long").alias("id")), allowMissingColumns=True)
    # Nulls are not collected, so a conversation without turns has an empty list.
    whole = (rows.where("id is not null").repartitionByRange("id").groupBy("id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
             .select("id", F.col("turns.digest").alias("turns"), F.col("turns.size").alias("sizes")).sortWithinPartitions("id"))
    nodes = stage(whole.mapInPandas(partial(_nodes, together=together, most=most), NODES), "trie-nodes")

    # A node has one row in a shard at most, so even the root's rows are few.
    same = Window.partitionBy("node")
    known = nodes.withColumns({"conv_id": F.min("first").over(same), "n_convs": F.sum("members").over(same),
                               "all_ending": F.sum("ending").over(same)})
    sums = known.groupBy("shard").applyInPandas(_subtree_sums, SUMS)
    return sums.repartition("node").sortWithinPartitions("node", "shard").mapInPandas(_whole_nodes, RESULT)
