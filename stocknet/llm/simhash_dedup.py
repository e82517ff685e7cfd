"""Near-duplicate documents by SimHash, linked with a self-join of binary tries.

A document's 64-bit fingerprint is the majority vote of its shingles' hashes.
Two fingerprints within ``max_bits`` differing bits agree on at least one of
``max_bits + 1`` blocks. So the fingerprints are turned to bring each block to
the top in turn, and every turn forms a binary trie whose top levels must match
exactly. Below them, pairs of nodes are traversed together: differing bits are
added up on the way down, and a pair is dropped once it has spent the budget.
Spark deals out the upper node pairs and splits those that hold too many
fingerprints; tasks finish the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from stocknet.llm.components import Forest, connected_components
from stocknet.llm.storage import stored

HASH_SEED = 42
#: Fingerprints that one node pair may hold before Spark splits it into its children's pairs.
NODE_ROWS = 20_000
#: Levels that such a split descends.
SPLIT_BITS = 4
#: Fingerprints that one task call handles, on average.
LOT_ROWS = 1_000
#: Comparisons under which a node pair is finished directly, and node pairs expanded at a time.
LEAF_PAIRS, FRONTIER = 64, 16_384


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text: bit set where over half of its shingles' hashes have it; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # both know ASCII only
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.array([xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprint_column(text: Column, shingle_words: int = 3) -> Column:
    """``fingerprint`` of a text column, as a signed long with the same bits."""

    @F.pandas_udf(LongType())
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle_words) for t in batch], dtype="int64")

    return of(text)


def join_nodes(values: np.ndarray, spans: np.ndarray, depth: int, spent: np.ndarray,
               max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of values within ``max_bits`` bits, from pairs of trie nodes at ``depth``.

    A node is a span of ``values`` (uint64) that share their first ``depth``
    bits and are sorted. ``spans`` has a row (from, to, from, to) per pair,
    ``spent`` the bits in which the two prefixes differ.
    """
    stack = [(spans, depth, spent)]
    while stack:
        spans, depth, spent = stack.pop()
        if len(spans) > FRONTIER:
            stack += [(spans[:FRONTIER], depth, spent[:FRONTIER]), (spans[FRONTIER:], depth, spent[FRONTIER:])]
            continue
        rows, others = spans[:, 1] - spans[:, 0], spans[:, 3] - spans[:, 2]
        live = (rows > 0) & (others > 0) & (spent <= max_bits)
        leaf = live & ((rows * others <= LEAF_PAIRS) | (depth == 64))
        for at in _slices(rows[leaf] * others[leaf]):
            a, b = _pairs(spans[leaf][at])
            near = np.bitwise_count(values[a] ^ values[b]) <= max_bits
            yield a[near], b[near]
        inner = live & ~leaf
        if not inner.any():
            continue
        zeros = np.concatenate([[0], np.cumsum((values >> np.uint64(63 - depth)) & np.uint64(1) == 0)])
        a, a_end, b, b_end = spans[inner].T
        a_mid, b_mid = a + zeros[a_end] - zeros[a], b + zeros[b_end] - zeros[b]
        crossed = a != b  # a node with itself has its mixed children once
        children = [np.stack(x, axis=1) for x in ((a, a_mid, b, b_mid), (a_mid, a_end, b_mid, b_end),
                                                  (a, a_mid, b_mid, b_end))]
        children.append(np.stack((a_mid, a_end, b, b_mid), axis=1)[crossed])
        cost = spent[inner]
        stack.append((np.concatenate(children), depth + 1,
                      np.concatenate([cost, cost, cost + 1, cost[crossed] + 1])))


def _slices(sizes: np.ndarray, most: int = 1 << 20) -> Iterator[slice]:
    """Runs of leaves with about ``most`` comparisons each."""
    ends = np.searchsorted(np.cumsum(sizes), np.arange(most, sizes.sum() + most, most), side="left") + 1
    start = 0
    for end in np.minimum(ends, len(sizes)):
        if end > start:
            yield slice(start, end)
        start = max(start, end)


def _pairs(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of positions between the two nodes of each row; within one node each pair once."""
    width = spans[:, 3] - spans[:, 2]
    sizes = (spans[:, 1] - spans[:, 0]) * width
    row = np.repeat(np.arange(len(spans)), sizes)
    k = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    a, b = spans[row, 0] + k // width[row], spans[row, 2] + k % width[row]
    once = (spans[row, 0] != spans[row, 2]) | (a < b)
    return a[once], b[once]


def _finish_nodes(lot: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Edges that connect what is linked within the node pairs of ``lot``."""
    lot = lot.assign(turned=lot["turned"].to_numpy().view(np.uint64))
    forest = Forest()
    for depth, level in lot.groupby("depth"):
        level = level.sort_values(["turn", "left", "right", "side", "turned"], kind="stable")
        values, nodes = level["turned"].to_numpy(), level["node"].to_numpy()
        pair = level.groupby(["turn", "left", "right"], sort=False).ngroup().to_numpy()
        side = level["side"].to_numpy()
        starts = np.flatnonzero(np.diff(pair, prepend=-1))
        ends = np.append(starts[1:], len(pair))
        first = starts + np.add.reduceat(side == 0, starts)
        same = level["left"].to_numpy()[starts] == level["right"].to_numpy()[starts]
        spans = np.stack((starts, first, np.where(same, starts, first), np.where(same, first, ends)), axis=1)
        differ = np.bitwise_count((level["left"].to_numpy() ^ level["right"].to_numpy())[starts].view(np.uint64))
        for a, b in join_nodes(values, spans, int(depth), differ.astype(np.int64), max_bits):
            for x, y in zip(nodes[a].tolist(), nodes[b].tolist()):
                forest.link(x, y)
    return forest.edges()


def _split_nodes(rows: DataFrame, max_bits: int) -> DataFrame:
    """Rows of node pairs, each dealt to the pairs of children that can still hold links."""
    child = F.shiftrightunsigned(F.expr("shiftleft(turned, depth)"), 64 - SPLIT_BITS)
    own = F.when(F.col("side") == 0, F.col("left")).otherwise(F.col("right"))
    other = F.when(F.col("side") == 0, F.col("right")).otherwise(F.col("left"))
    rows = rows.select("*", F.shiftleft(own, SPLIT_BITS).bitwiseOR(child).alias("own"), (own == other).alias("same"),
                       F.explode(F.transform(F.sequence(F.lit(0), F.lit(2**SPLIT_BITS - 1)),
                                             lambda x: F.shiftleft(other, SPLIT_BITS).bitwiseOR(x.cast("long")))
                                 ).alias("other"))
    # A node joined with itself gives its children's pairs once, the lower child on the left.
    side = F.when(F.col("same"), (F.col("own") > F.col("other")).cast("int")).otherwise(F.col("side"))
    ends = {"left": F.when(side == 0, F.col("own")).otherwise(F.col("other")),
            "right": F.when(side == 0, F.col("other")).otherwise(F.col("own"))}
    return (rows.where(F.bit_count(F.col("own").bitwiseXOR(F.col("other"))) <= max_bits)
            .select("turn", *[c.alias(k) for k, c in ends.items()], side.alias("side"),
                    (F.col("depth") + SPLIT_BITS).alias("depth"), "turned", "node"))


def fingerprint_links(nodes: DataFrame, max_bits: int = 3, node_rows: int = NODE_ROWS) -> DataFrame:
    """Edges (a, b) that connect all fingerprints within ``max_bits`` bits of each other.

    ``nodes`` has one row per distinct fingerprint: ``fingerprint`` and ``node``,
    both long. Linked nodes end up connected, not necessarily by an edge each.
    """
    top = 64 // (max_bits + 1)
    # Shifts count modulo 64, so turn 0 leaves the fingerprint as it is.
    turned = F.expr(f"shiftleft(fingerprint, turn * {top}) | shiftrightunsigned(fingerprint, 64 - turn * {top})")
    prefix = F.shiftrightunsigned("turned", 64 - top)
    n = nodes.count()
    rows = (nodes.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(max_bits)))).withColumn("turned", turned)
            .select("turn", prefix.alias("left"), prefix.alias("right"), F.lit(0).alias("side"),
                    F.lit(top).alias("depth"), "turned", "node"))
    pair = ["turn", "left", "right", "depth"]
    done = []
    while True:
        large = rows.groupBy(pair).count().where((F.col("count") > node_rows) & (F.col("depth") <= 64 - SPLIT_BITS))
        large = stored(large.drop("count"), "large-nodes")
        if large.isEmpty():
            break
        done.append(rows.join(large, pair, "left_anti"))
        rows = stored(_split_nodes(rows.join(large, pair), max_bits), "split-nodes")
    for part in done:
        rows = rows.unionByName(part)
    lots = max(1, (max_bits + 1) * n // LOT_ROWS)
    return (rows.groupBy(F.pmod(F.xxhash64("turn", "left", "right"), F.lit(lots)).alias("lot"))
            .applyInPandas(lambda lot: _finish_nodes(lot.drop(columns="lot", errors="ignore"), max_bits), "a long, b long"))


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``docs`` (doc_id, text).

    Returns doc_id, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest doc_id that links reach. Null, blank and wordless texts have
    fingerprint 0 and are linked like any other. Rows that share a doc_id count
    as one document; rows without one get a fingerprint but no group. No rows
    give no rows; other columns are ignored.
    """
    marked = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                                fingerprint_column(docs["text"], shingle_words).alias("fingerprint")), "fingerprints")
    nodes = stored(marked.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
                   "distinct-fingerprints")
    found = connected_components(fingerprint_links(nodes, max_bits))
    groups = stored(nodes.join(found, "node", "left")
                    .select("fingerprint", F.coalesce("component", "node").alias("component_id")), "groups")
    return (marked.join(groups, "fingerprint", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the smallest doc_id.

    Of rows that repeat a doc_id one stays; rows without a doc_id all stay.
    """
    groups = simhash_groups(docs, shingle_words, max_bits)
    spare = stored(groups.where("doc_id != component_id").select("doc_id").distinct(), "spare-documents")
    repeated = stored(docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"),
                      "repeated-ids")
    left = docs.join(spare, "doc_id", "left_anti")
    return (left.join(repeated, "doc_id", "left_anti")
            .unionByName(left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(docs.columns))
