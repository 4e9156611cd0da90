"""A trie of all conversations: which beginnings they share and what sharing them saves.

Distinct conversations are sorted by their turns and cut into shards of
neighbours, so that a shard holds whole subtrees but for the nodes on its first and
last path.  Each shard is packed into a double array over dense numbers of its
turns: from the node in slot s, turn t leads to slot BASE[s] + t if CHECK there
says s.  Walking all conversations through the arrays gives the nodes' counts.
Nodes on the outer paths are merged with those of neighbouring shards, group by
group, until none is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrec.llm.stored import stored

#: Turns of different conversations that a shard holds; one longer conversation has its own.
SHARD_TURNS = 250_000
#: Neighbouring partitions whose outer paths are merged by one task.
MERGED = 64
#: Conversation ids that are written out together.
IDS = 8192
NODE = "key string, parent_key string, parent_conv long, conv_id long, depth int, chars long, n_convs long, n_children long, n_leaves long, saved long, ends string"
OUTER = f"{NODE}, part long, shard long, first boolean, last boolean"


class DoubleArray:
    """A trie in two arrays; slots with a negative CHECK are free."""

    def __init__(self, size: int) -> None:
        self.base, self.check = np.zeros(size, np.int64), np.full(size, -1, np.int64)
        self.check[0], self.free, self.top = 0, 1, 1

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base, self.check = np.append(self.base, np.zeros(more, np.int64)), np.append(self.check, np.full(more, -1, np.int64))

    def add(self, slot: int, turns: np.ndarray, tries: int = 16) -> None:
        """Give the node in ``slot`` a child for each of ``turns`` (ascending)."""
        while self.free < self.top and self.check[self.free] >= 0:
            self.free += 1
        at, span = self.free, turns - turns[0]
        for _ in range(tries):
            self._grow(at + int(span[-1]) + 1)
            if (self.check[at + span] < 0).all():
                break
            at += 1
        else:
            at = self.top  # everything from here on is free
            self._grow(at + int(span[-1]) + 1)
        self.base[slot] = at - turns[0]
        self.check[at + span] = slot
        self.top = max(self.top, at + int(span[-1]) + 1)

    def follow(self, slots: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The child of each slot by its turn; all of them exist."""
        found = self.base[slots] + turns
        assert (self.check[found] == slots).all()
        return found


def _shard_nodes(own: pd.DataFrame) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """The nodes of sorted, distinct conversations, parents first, and those on the first and on the last path."""
    lengths = own["path"].str.len().to_numpy(np.int64)
    starts = np.cumsum(lengths) - lengths
    flat = np.concatenate([*own["path"], np.empty(0, object)])
    names, turns = np.unique(flat.astype(str), return_inverse=True)
    chars = np.concatenate([*own["chars"], np.empty(0, np.int64)])

    trie, at, depth = DoubleArray(2 * len(flat) + 2), np.zeros(len(own), np.int64), 0
    slots, parents, depths, sizes, name = [np.zeros(1, np.int64)], [np.full(1, -1)], [np.zeros(1, np.int64)], [np.zeros(1, np.int64)], [np.full(1, -1)]
    longer = np.flatnonzero(lengths > 0)
    while len(longer):
        here, turn = at[longer], turns[starts[longer] + depth]
        # Sorted conversations with the same beginning are neighbours.
        new = np.flatnonzero((np.diff(here, prepend=-1) != 0) | (np.diff(turn, prepend=-1) != 0))
        families = np.flatnonzero(np.diff(here[new], prepend=-1))
        for a, b in zip(families, np.append(families[1:], len(new))):
            trie.add(int(here[new[a]]), turn[new[a:b]])
        at[longer] = trie.follow(here, turn)
        slots.append(at[longer][new])
        parents.append(here[new])
        sizes.append(chars[starts[longer] + depth][new])
        name.append(turn[new])
        depth += 1
        depths.append(np.full(len(new), depth))
        longer = longer[lengths[longer] > depth]

    slots = np.concatenate(slots)
    number = np.empty(int(slots.max()) + 1, np.int64)
    number[slots] = np.arange(len(slots))
    parent = np.concatenate(parents)
    parent[1:] = number[parent[1:]]
    n_convs, conv_id = np.zeros(len(slots), np.int64), np.full(len(slots), np.iinfo(np.int64).max)
    at, depth, longer, members, smallest = np.zeros(len(own), np.int64), 0, np.arange(len(own)), own["n"].to_numpy(), own["conv_id"].to_numpy()
    outer = [[0], [0]]
    while len(longer):
        node = number[at[longer]]
        np.add.at(n_convs, node, members[longer])
        np.minimum.at(conv_id, node, smallest[longer])
        longer = longer[lengths[longer] > depth]
        at[longer] = trie.follow(at[longer], turns[starts[longer] + depth])
        depth += 1
        for path, end in zip(outer, (0, len(own) - 1)):
            if lengths[end] >= depth:
                path.append(int(number[at[end]]))
    ends = np.full(len(slots), None, object)
    ends[number[at]] = own["ends"].to_numpy()
    nodes = {"parent": parent, "depth": np.concatenate(depths), "chars": np.concatenate(sizes), "name": np.append(names, "")[np.concatenate(name)], "n_convs": n_convs, "conv_id": conv_id, "ends": ends}
    return nodes, np.array(outer[0]), np.array(outer[1])


def _summed(nodes: dict[str, np.ndarray], waits: np.ndarray) -> None:
    """Add up children, leaves and savings from the deepest nodes to the root; nodes that wait for other shards pass nothing on."""
    parent, depth = nodes["parent"], nodes["depth"]
    order = np.argsort(depth, kind="stable")
    levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)
    for level in reversed(levels):
        done = level[~waits[level]]
        nodes["n_leaves"][done] += nodes["n_children"][done] == 0
        nodes["saved"][done] += (nodes["n_convs"][done] - 1) * nodes["chars"][done]
        done = done[parent[done] >= 0]
        np.add.at(nodes["n_children"], parent[done], 1)
        for total in ("n_leaves", "saved"):
            np.add.at(nodes[total], parent[done], nodes[total][done])


def _shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    part, shard, held, turns = TaskContext.get().partitionId(), 0, [], 0

    def nodes_of(own: pd.DataFrame) -> pd.DataFrame:
        nodes, first, last = _shard_nodes(own)
        n = len(nodes["depth"])
        nodes |= {c: np.zeros(n, np.int64) for c in ("n_children", "n_leaves", "saved")}
        key, on_first, on_last = np.full(n, None, object), np.zeros(n, bool), np.zeros(n, bool)
        on_first[first], on_last[last] = True, True
        for path in (first, last):
            for node in path:  # a node's key is a digest of its turns
                key[node] = sha256(f"{key[nodes['parent'][node]]}{nodes['name'][node]}".encode()).hexdigest() if node else ""
        _summed(nodes, on_first | on_last)
        parent, _ = nodes.pop("parent"), nodes.pop("name")
        parent_key = np.where(parent < 0, None, key[parent])
        parent_conv = pd.array(np.where(parent < 0, 0, nodes["conv_id"][parent]), "Int64")
        parent_conv[pd.notna(parent_key) | (parent < 0)] = pd.NA
        return pd.DataFrame(nodes | {"key": key, "parent_key": parent_key, "parent_conv": parent_conv, "part": part, "shard": shard, "first": on_first, "last": on_last})

    for batch in batches:
        sizes = np.cumsum(batch["path"].str.len().to_numpy(np.int64) + 1)
        start = 0
        while start < len(batch):
            before = int(sizes[start - 1]) if start else 0
            end = max(start + (not held), int(np.searchsorted(sizes, before + SHARD_TURNS - turns, "right")))
            held.append(batch.iloc[start:end])
            turns += int(sizes[end - 1]) - before if end > start else 0
            if end < len(batch):
                yield nodes_of(pd.concat(held, ignore_index=True))
                shard, held, turns = shard + 1, [], 0
            start = end
    if held:
        yield nodes_of(pd.concat(held, ignore_index=True))


def _merging(last_turn: bool):
    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["part", "shard"], kind="stable")
        places = rows["part"].to_numpy() * (1 << 32) + rows["shard"].to_numpy()
        first, last = (set(rows["key"][(places == end) & rows[side]]) for end, side in ((places[0], "first"), (places[-1], "last")))
        sums = {c: "sum" for c in ("n_convs", "n_children", "n_leaves", "saved")}
        same = {c: "first" for c in ("parent_key", "depth", "chars", "ends", "part", "shard")}
        merged = rows.groupby("key", sort=False).agg(sums | same | {"conv_id": "min"}).reset_index()
        nodes = {c: merged[c].to_numpy().copy() for c in (*sums, "depth", "chars")}
        nodes["parent"] = pd.Index(merged["key"]).get_indexer(merged["parent_key"])
        merged["first"], merged["last"] = (merged["key"].isin(path) & (not last_turn) for path in (first, last))
        _summed(nodes, (merged["first"] | merged["last"]).to_numpy())
        return merged.assign(parent_conv=pd.array([pd.NA] * len(merged), "Int64"), shard=0, **{c: nodes[c] for c in sums})

    return merge


def _texts_of_ids(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by conversation text and ids, put together for each text; ids are hashed as they pass."""
    held = None
    for batch in rows:
        done = []
        for key, path, chars, ids, n, conv_id in batch[["key", "path", "chars", "ids", "n", "conv_id"]].itertuples(index=False, name=None):
            if held and held[0] == key:
                held[3].update(f",{ids}".encode())
                held[4] += n
                continue
            if held:
                done.append(held)
            held = [key, path, chars, sha256(ids.encode()), n, conv_id]
        yield pd.DataFrame([(p, c, d.hexdigest(), n, i) for _, p, c, d, n, i in done], columns=["path", "chars", "ends", "n", "conv_id"])
    if held:
        yield pd.DataFrame([(held[1], held[2], held[3].hexdigest(), held[4], held[5])], columns=["path", "chars", "ends", "n", "conv_id"])


def prefix_trie(turns: DataFrame, conversations: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """One row for each different beginning of the conversations, the empty one included.

    ``conversations`` lists the ids of all of them, also those without a row in
    ``turns``; ids are integers, and rows with a null id take no part.  Turns are
    ordered by ``turn_col``, null first, then by role and text; a null role or text
    is empty, and repeated rows count each.  Columns: conv_id (the smallest one
    that begins so), depth (turns), parent_conv_id, n_convs, n_children, n_leaves
    (beginnings in the subtree that nothing follows), saved_tokens (characters that
    need not be repeated if the subtree's shared turns are kept once) and
    ends_sha256 (of the comma-joined ids of conversations that end here).  Other
    columns are not read.  Without conversations there are no rows.  One
    conversation's turns fit a task, as a digest each.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32)
    own = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv"), F.struct(F.col(turn_col).alias("turn"), digest.alias("digest"), F.length(text).cast("long").alias("chars")).alias("said")
    )
    said = own.groupBy("conv").agg(F.sort_array(F.collect_list("said")).alias("said"))
    ids = conversations.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("conv")).distinct()
    paths = ids.join(said, "conv", "left").select(
        "conv", F.coalesce("said.digest", F.array().cast("array<string>")).alias("path"), F.coalesce("said.chars", F.array().cast("array<bigint>")).alias("chars")
    ).withColumn("key", F.sha2(F.array_join("path", ""), 256))
    # Ids in a range are joined in parallel, and each is there once, so a group is bounded by the range.
    ranges = paths.groupBy("key", F.floor(F.col("conv") / IDS).alias("range")).agg(
        F.first("path").alias("path"), F.first("chars").alias("chars"), F.array_join(F.transform(F.sort_array(F.collect_list("conv")), lambda c: c.cast("string")), ",").alias("ids"),
        F.count(F.lit(1)).alias("n"), F.min("conv").alias("conv_id"),
    )
    distinct = stored(
        ranges.repartition("key").sortWithinPartitions("key", "range").mapInPandas(_texts_of_ids, "path array<string>, chars array<bigint>, ends string, n long, conv_id long"), "conversations"
    )
    size = distinct.agg(F.sum(F.size("path") + 1)).first()[0] or 0
    parts = -(-size // SHARD_TURNS) or 1
    nodes = stored(distinct.repartitionByRange(parts, "path").sortWithinPartitions("path").mapInPandas(_shards, OUTER), "shards")
    inner, outer = [nodes.where("key is null")], nodes.where("key is not null")
    last = outer.agg(F.max("part")).first()[0]
    while last is not None:
        group, last = F.floor(F.col("part") / MERGED), last // MERGED
        merged = stored(outer.withColumn("group", group).groupBy("group").applyInPandas(_merging(not last), OUTER), "merged")
        inner.append(merged.where("not first and not last"))
        outer = merged.where("first or last").withColumn("part", group)
        if not last:
            break
    found = inner[0]
    for more in inner[1:]:
        found = found.unionByName(more)
    parents = found.where("key is not null").select(F.col("key").alias("of"), F.col("conv_id").alias("outer_conv"))
    return found.join(parents, F.col("parent_key") == F.col("of"), "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), F.coalesce("parent_conv", "outer_conv").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        F.col("saved").alias("saved_tokens"), F.coalesce("ends", F.lit(sha256(b"").hexdigest())).alias("ends_sha256"),
    )
