"""Shared beginnings of conversations as a trie, for caches that keep common prefixes.

Every sequence of first turns is a node, named by a digest. A task numbers the
distinct nodes of the conversations that it reads by a minimal perfect hash and
keeps them in flat arrays: counts are scattered into the nodes where
conversations end and added up through the parents' numbers, deepest nodes
first. Spark adds up what the tasks found. Texts are hashed where they are read
and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocknet.llm.storage import stored

#: Places per key in the levels of a perfect hash, and odd factors that mix keys.
SPREAD = 1.3
MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], dtype=np.uint64)
#: Conversations whose ids differ only in so many low bits are listed together.
LIST_BITS = 12
NODE = ["a", "b"]


def _mixed(a: np.ndarray, b: np.ndarray, level: int) -> np.ndarray:
    """Another hash of 128-bit keys for every level."""
    x = a.view(np.uint64) * MIX[0] ^ (b.view(np.uint64) + np.uint64(level)) * MIX[1]
    x = (x ^ x >> np.uint64(31)) * MIX[2]
    return x ^ x >> np.uint64(29)


class PerfectSlots:
    """Numbers 0 to n-1 for n distinct keys of two longs each.

    On every level, keys that have their place to themselves are numbered there
    by rank; the others move on to the next. The keys are kept by number, so
    that a key that is not among them is found out.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.a, self.b = np.zeros_like(a), np.zeros_like(b)
        rest, used = np.arange(len(a)), 0
        while len(rest):
            size = int(len(rest) * SPREAD) + 1
            place = (_mixed(a[rest], b[rest], len(self.levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(place, minlength=size) == 1
            rank = np.cumsum(alone) - 1 + used
            placed = alone[place]
            self.a[rank[place[placed]]], self.b[rank[place[placed]]] = a[rest[placed]], b[rest[placed]]
            self.levels.append((alone, rank))
            rest, used = rest[~placed], used + int(alone.sum())

    def of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The numbers of keys; -1 for those that have none."""
        slots, rest = np.full(len(a), -1), np.arange(len(a))
        for level, (alone, rank) in enumerate(self.levels):
            place = (_mixed(a[rest], b[rest], level) % np.uint64(len(alone))).astype(np.int64)
            found = alone[place]
            slots[rest[found]] = rank[place[found]]
            rest = rest[~found]
        known = slots >= 0
        known[known] = (self.a[slots[known]] == a[known]) & (self.b[slots[known]] == b[known])
        return np.where(known, slots, -1)


class NodeTable:
    """The trie of some conversations, one flat array for each property of a node."""

    def __init__(self, a: Iterable[np.ndarray], b: Iterable[np.ndarray], size: Iterable[np.ndarray]) -> None:
        """Takes two hashes and the size of each turn, by conversation."""
        a, b, size = list(a), list(b), list(size)
        turns = np.array([len(x) for x in a])
        self.starts = np.cumsum(turns + 1) - turns - 1  # every conversation begins at the root
        self.ends = self.starts + turns
        depth = np.arange(int((turns + 1).sum())) - np.repeat(self.starts, turns + 1)
        flat_a, flat_b, flat_size = (self._flat(x, depth) for x in (a, b, size))
        path_a, path_b = self._prefixes(flat_a, turns), self._prefixes(flat_b, turns)
        order = np.lexsort((path_b, path_a))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (np.diff(path_a[order]) != 0) | (np.diff(path_b[order]) != 0)
        distinct = order[new]
        self.slots = PerfectSlots(path_a[distinct], path_b[distinct])
        self.path = self.slots.of(path_a, path_b)
        self.depth, self.size, self.parent = (np.zeros(len(distinct), dtype=np.int64) for _ in range(3))
        self.depth[self.path], self.size[self.path] = depth, flat_size
        self.parent[self.path[1:]] = self.path[:-1]
        self.parent[self.depth == 0] = -1
        by_depth = np.argsort(self.depth, kind="stable")
        self.levels = np.split(by_depth, np.searchsorted(self.depth[by_depth], np.arange(1, self.depth.max(initial=0) + 1)))

    @staticmethod
    def _flat(turns: list[np.ndarray], depth: np.ndarray) -> np.ndarray:
        flat = np.zeros(len(depth), dtype=np.int64)
        flat[depth > 0] = np.concatenate(turns) if turns else 0
        return flat

    def _prefixes(self, hashes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """Digest of each first so many turns: their hashes, which hold their places, combined."""
        running = np.bitwise_xor.accumulate(hashes)
        before = np.concatenate([[0], running])[self.starts]
        return running ^ np.repeat(before, turns + 1)

    def add_up(self, values: np.ndarray, combine: np.ufunc = np.add) -> np.ndarray:
        """Every node's value combined with those of all nodes below it."""
        total = values.copy()
        for level in self.levels[:0:-1]:
            combine.at(total, self.parent[level], total[level])
        return total


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Nodes of each batch of conversations with how many and which first of them go through."""
    for batch in batches:
        table = NodeTable(batch["a"], batch["b"], batch["size"])
        ends, ids = table.path[table.ends], batch["conv_id"].to_numpy()
        first = np.full(len(table.depth), np.iinfo(np.int64).max)
        np.minimum.at(first, ends, ids)
        up = np.maximum(table.parent, 0)
        yield pd.DataFrame({
            "a": table.slots.a, "b": table.slots.b, "depth": table.depth, "size": table.size,
            "up_a": table.slots.a[up], "up_b": table.slots.b[up],
            "n_convs": table.add_up(np.bincount(ends, minlength=len(table.depth))), "conv_id": table.add_up(first, np.minimum)})


def _summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums over the subtrees of all nodes on the paths of a batch, of the values at the ends of those paths."""
    for batch in batches:
        table = NodeTable(batch["a"], batch["b"], batch["size"])
        counts = np.array([len(x) for x in batch["saved"]])
        own = np.repeat(table.ends + 1 - (np.cumsum(counts)), counts) + np.arange(counts.sum())
        sums = {}
        for name in ("saved", "leaves"):
            values = np.zeros(len(table.depth), dtype=np.int64)
            values[table.path[own]] = np.concatenate(list(batch[name]))
            sums[name] = table.add_up(values)
        yield pd.DataFrame({"a": table.slots.a, "b": table.slots.b} | sums)


def _listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digest of each node's list; its parts come in order, one node after another."""
    node, digest = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(batch["a"], batch["b"], batch["ids"]):
            if (a, b) == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), sha256()
            digest.update(ids.encode())
        yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=["a", "b", "ends_sha256"])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Hashes and sizes of each conversation's turns in order, as (conv_id, a, b, size)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"),
                    F.octet_length(text).cast("long").alias("size"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = (rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")))
    placed = lambda name: F.transform("turns", lambda x, i: F.xxhash64(i, x[name])).alias(name)
    return ordered.select("conv_id", placed("a"), placed("b"), F.col("turns.size").alias("size"))


def ends_digests(paths: DataFrame) -> DataFrame:
    """SHA-256 of the ids, in order and with commas between, of the conversations that end at each node.

    Ids are first joined in lists of neighbours, so that a node where very many
    conversations end gets few rows; these are hashed as they pass by.
    """
    whole = lambda name: F.aggregate(name, F.lit(0).cast("long"), lambda x, y: x.bitwiseXOR(y)).alias(name)
    parts = (paths.select("conv_id", whole("a"), whole("b"))
             .groupBy("a", "b", F.shiftright("conv_id", LIST_BITS).alias("part"))
             .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    return (parts.repartition("a", "b").sortWithinPartitions("a", "b", "part").select("a", "b", "ids")
            .mapInPandas(_listed, "a long, b long, ends_sha256 string"))


def _matches(left: DataFrame, right: DataFrame, names: tuple[str, str] = ("a", "b")) -> Column:
    return (left[names[0]] == right["__a"]) & (left[names[1]] == right["__b"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations in ``turns`` (conv_id, turn, role, text), one row per node.

    A node is a sequence of first turns that some conversation begins with; the
    root has none. Gives ``conv_id`` (the smallest that begins so), ``depth``,
    ``parent_conv_id`` (null at the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes below or at it without children), ``saved_bytes`` (what
    a cache of prefixes saves in its subtree: each node's last text for every
    conversation but one) and ``ends_sha256`` (of the ids that end there).

    Turns are ordered by ``turn``, nulls first; among equal ones the order is
    arbitrary but the same for equal turns. Null roles and texts are empty.
    Repeated rows are repeated turns. Rows without conv_id are left out.
    ``conversations`` (conv_id) may name further ones without turns. No
    conversations give no rows. A conversation's turns meet in one task as
    three numbers each.
    """
    paths = stored(conversation_paths(turns, conversations), "paths")
    nodes = stored(paths.mapInPandas(_counted, "a long, b long, depth long, size long, up_a long, up_b long, n_convs long, conv_id long")
                   .groupBy("a", "b").agg(*[F.min(x).alias(x) for x in ("depth", "size", "up_a", "up_b", "conv_id")],
                                          F.sum("n_convs").alias("n_convs")), "nodes")
    children = (nodes.where("depth > 0").groupBy(F.col("up_a").alias("__a"), F.col("up_b").alias("__b"))
                .agg(F.count("*").alias("n_children")))
    family = stored(nodes.join(children, _matches(nodes, children), "left")
                    .select(*nodes.columns, F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children")), "families")
    # A conversation is the smallest at the last nodes of its path, if at any.
    own = (family.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "depth", ((F.col("n_convs") - 1) * F.col("size")).alias("saved"), (F.col("n_children") == 0).cast("long").alias("leaves")))).alias("own"))
        .select("conv_id", "own.saved", "own.leaves"))
    sums = (paths.join(own, "conv_id").mapInPandas(_summed, "a long, b long, saved long, leaves long")
            .groupBy(F.col("a").alias("__a"), F.col("b").alias("__b")).agg(F.sum("saved").alias("saved_bytes"), F.sum("leaves").alias("n_leaves")))
    ends = ends_digests(paths).withColumnsRenamed({"a": "__a", "b": "__b"})
    parents = nodes.select(F.col("a").alias("__a"), F.col("b").alias("__b"), F.col("conv_id").alias("parent_conv_id"))
    whole = family.join(sums, _matches(family, sums)).drop("__a", "__b")
    whole = whole.join(ends, _matches(whole, ends), "left").drop("__a", "__b")
    whole = whole.join(parents, _matches(whole, parents, ("up_a", "up_b")) & (whole["depth"] > 0), "left")
    return whole.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes",
                        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
