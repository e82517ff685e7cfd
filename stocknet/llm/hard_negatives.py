"""Hard negatives for contrastive training, found in packed R-trees.

Vectors are dealt into tiles by sort-tile-recursive packing: slabs of equal
size by one coordinate, cut again by the next. Each tile is packed the same way
into an R-tree. A node's bounding box gives an interval for every term of an
inner product, and their sum one for the score, so a search takes the box with
the highest possible score first and leaves out boxes that lie outside of the
wanted scores or strictly below the worst that is kept.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocknet.llm.storage import stored

#: Components are scored as whole numbers of this fraction, so that scores are exact and can tie.
SCALE = 256
#: Vectors from which the tiles' borders are taken at most; every vector is indexed.
SAMPLE = 20_000
#: Vectors in a tree, searches that it serves at a time, vectors in a leaf and children of a node.
TREE_VECTORS, SEARCHES, LEAF, FANOUT = 65_536, 4_096, 256, 16


def slabs(x: np.ndarray, rows: np.ndarray, pages: int, axes: list[int]) -> Iterator[np.ndarray]:
    """``rows`` of ``x`` in ``pages`` parts of equal size, cut along one of ``axes`` after the other."""
    if pages <= 1 or not axes:
        yield from np.array_split(rows, max(pages, 1))
        return
    n = int(np.ceil(pages ** (1 / min(len(axes), np.ceil(np.log2(pages))))))
    for part in np.array_split(rows[x[rows, axes[0]].argsort(kind="stable")], n):
        yield from slabs(x, part, -(-pages // n), axes[1:])


def widest(x: np.ndarray) -> list[int]:
    """Coordinates from the one that differs most between vectors."""
    return [int(i) for i in x.astype(float).var(axis=0).argsort(kind="stable")[::-1]]


@dataclass(frozen=True)
class Tiles:
    """Borders between tiles, fitted on a sample: slabs by one coordinate, each with its own slabs by the next."""

    axis: int
    borders: np.ndarray
    parts: tuple[Tiles | None, ...]

    @staticmethod
    def fit(x: np.ndarray, pages: int, axes: list[int]) -> Tiles | None:
        if pages <= 1 or len(x) < 2 or not axes:
            return None
        n = int(np.ceil(pages ** (1 / min(len(axes), np.ceil(np.log2(pages))))))
        parts = np.array_split(x[x[:, axes[0]].argsort(kind="stable")], n)
        return Tiles(axes[0], np.array([p[0, axes[0]] for p in parts[1:] if len(p)]),
                     tuple(Tiles.fit(p, -(-pages // n), axes[1:]) for p in parts))

    def of(self, x: np.ndarray) -> list[str]:
        slab = np.searchsorted(self.borders, x[:, self.axis], side="right")
        tile = np.array([f"{i}" for i in slab], dtype=object)
        for i, part in enumerate(self.parts):
            rows = np.flatnonzero(slab == i)
            if part is not None and len(rows):
                tile[rows] = [f"{i}.{rest}" for rest in part.of(x[rows])]
        return list(tile)


class PackedTree:
    """An R-tree over the rows of ``x``, packed leaf by leaf."""

    def __init__(self, x: np.ndarray) -> None:
        leaves = [rows for rows in slabs(x, np.arange(len(x)), -(-len(x) // LEAF), widest(x)) if len(rows)]
        #: Of every node: the rows below it if it is a leaf, else its children; and its box.
        self.below: list[np.ndarray] = leaves
        self.n_leaves = len(leaves)
        low, high = [np.array([f(x[rows], axis=0) for rows in leaves]) for f in (np.min, np.max)]
        level = np.arange(len(leaves))
        while len(level) > 1:
            middles = low[level] + high[level]
            groups = [level[rows] for rows in slabs(middles, np.arange(len(level)), -(-len(level) // FANOUT), widest(middles)) if len(rows)]
            level = np.arange(len(self.below), len(self.below) + len(groups))
            self.below += groups
            low = np.concatenate([low, [low[g].min(axis=0) for g in groups]])
            high = np.concatenate([high, [high[g].max(axis=0) for g in groups]])
        self.low, self.high = low, high

    def bounds(self, query: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and the highest score that vectors in the boxes of ``nodes`` can have."""
        plus, minus = np.maximum(query, 0), np.minimum(query, 0)
        low, high = self.low[nodes], self.high[nodes]
        return low @ plus + high @ minus, high @ plus + low @ minus


class _Best:
    """The first ``k`` rows by score, then id, of those whose score lies in a window."""

    def __init__(self, low: int, high: int, k: int) -> None:
        self.low, self.high, self.k = low, high, k
        self.scores, self.ids = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    @property
    def needed(self) -> int:
        """The lowest score that can still change the result."""
        return self.scores[-1] if len(self.scores) == self.k else self.low

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.needed) & (scores <= self.high)
        if fits.any():
            scores, ids = np.concatenate([self.scores, scores[fits]]), np.concatenate([self.ids, ids[fits]])
            first = np.lexsort((ids, -scores))[:self.k]
            self.scores, self.ids = scores[first], ids[first]


def search(tree: PackedTree, x: np.ndarray, ids: np.ndarray, allowed: np.ndarray, query: np.ndarray, wanted: list[_Best]) -> None:
    """Fills ``wanted`` with the ``allowed`` rows of a tree, boxes with the highest possible score first."""
    top = np.array([len(tree.below) - 1])
    boxes = [(-tree.bounds(query, top)[1][0], int(top[0]))]
    while boxes:
        highest, node = heapq.heappop(boxes)
        needed = min(w.needed for w in wanted)
        if -highest < needed:
            return
        below = tree.below[node]
        if node < tree.n_leaves:
            below = below[allowed[below]]
            scores = (x[below] @ query).astype(np.int64)
            for w in wanted:
                w.add(scores, ids[below])
            continue
        lowest, highest = tree.bounds(query, below)
        for k in np.flatnonzero((highest >= needed) & (lowest <= max(w.high for w in wanted))):
            heapq.heappush(boxes, (-highest[k], int(below[k])))


def _searched(unit: pd.DataFrame, k: int, same_label: bool) -> pd.DataFrame:
    """Results of one tree for the searches dealt to it."""
    is_query = unit["windows"].notna().to_numpy()
    rows, queries = unit[~is_query], unit[is_query]
    found = []
    if len(rows) and len(queries):
        width = max(map(len, unit["x"]))
        kind = float if unit["norm"].max() < 2**40 else object  # sums of products are exact in both
        wide = lambda part: np.stack([np.pad(v, (0, width - len(v))) for v in part["x"]]).astype(kind)
        x, ids, labels = wide(rows), rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        tree = PackedTree(x)
        for q, anchor, label, windows in zip(wide(queries), queries["vec_id"], queries["label"], queries["windows"]):
            wanted = [_Best(w["low"], w["high"], k) for w in windows]
            allowed = (labels == label) & (ids != anchor) if same_label else labels != label
            search(tree, x, ids, allowed, q, wanted)
            found += [(anchor, w["wish"], int(i), int(s)) for w, best in zip(windows, wanted) for i, s in zip(best.ids, best.scores)]
    return pd.DataFrame(found, columns=["anchor_id", "wish", "vec_id", "score"]).astype("int64")


def _first(found: DataFrame, k: int) -> DataFrame:
    """The first ``k`` of every search by score, then id, with their ``rank``."""
    order = Window.partitionBy("anchor_id", "wish").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_all(tiles: DataFrame, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The first ``k`` rows of ``tiles`` for every window of ``queries`` (vec_id, label, x, norm, windows).

    Trees and blocks of searches have a bounded size; each block meets each tree once.
    """
    trees = (tiles.agg(F.max("tree")).first()[0] or 0) + 1
    blocks = max(1, -(-queries.count() // SEARCHES))
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("tree", all_of(trees))
    found = (tiles.withColumn("block", all_of(blocks)).unionByName(asked, allowMissingColumns=True).groupBy("tree", "block")
             .applyInPandas(lambda unit: _searched(unit, k, same_label), "anchor_id long, wish long, vec_id long, score long"))
    return _first(found, k)


def scaled_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """Rows that can be scored, one for each vec_id, as (vec_id, label, x, norm, is_anchor) with whole numbers in ``x``."""
    finite = F.forall("embedding", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    scaled = F.transform("embedding", lambda v: F.floor(v.cast("double") * scale))
    norm = F.aggregate("x", F.lit(0.0), lambda total, v: total + v.cast("double") * v.cast("double"))
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), scaled.alias("x"), "is_anchor")
            .withColumn("norm", norm).where(F.col("norm") < float(2**62)))
    return (rows.groupBy("vec_id").agg(F.min(F.struct("label", "x", "norm")).alias("row"), F.max("is_anchor").alias("is_anchor"))
            .select("vec_id", "row.*", "is_anchor"))


def tiled(rows: DataFrame, keep: int) -> DataFrame:
    """``rows`` (vec_id, label, x, norm) with the number of the ``tree`` that holds each.

    Of equal vectors with one label, searches can only return the ``keep``
    with the smallest ids, so no tile fills up with copies. A tile with
    more rows than a tree holds is dealt to several.
    """
    copies = Window.partitionBy("label", "x").orderBy("vec_id")
    distinct = stored(rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= keep).drop("copy"), "distinct-vectors")
    total = distinct.count()
    sample = distinct.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("x").toPandas()["x"]
    width = max(map(len, sample), default=0)
    wide = lambda vectors: np.stack([np.pad(v[:width], (0, max(0, width - len(v)))) for v in vectors])
    borders = Tiles.fit(wide(sample), -(-total // TREE_VECTORS), widest(wide(sample))) if width else None

    @F.pandas_udf("string")
    def tile_of(x: pd.Series) -> pd.Series:
        return pd.Series(borders.of(wide(x)), index=x.index, dtype=object)

    placed = distinct.withColumn("tile", F.lit("")) if borders is None else stored(distinct.withColumn("tile", tile_of("x")), "tiles")
    parts = placed.groupBy("tile").agg(F.ceil(F.count("*") / TREE_VECTORS).cast("int").alias("parts"))
    before = F.sum("parts").over(Window.orderBy("tile")) - F.col("parts")
    part = F.pmod(F.xxhash64("vec_id"), F.col("parts"))
    return placed.join(parts.withColumn("before", before), "tile").select(
        "vec_id", "label", "x", "norm", (F.col("before") + part).cast("int").alias("tree"))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                        scale: int = SCALE) -> DataFrame:
    """Rows of other labels that are nearly as similar to an anchor as its positives are.

    ``vectors`` has vec_id, embedding and label; ``is_anchor`` picks the rows
    to search for. An anchor's positives are the first ``positives`` other rows
    of its label by inner product, then vec_id. For each, the first
    ``negatives`` rows of other labels are returned whose score is at most the
    positive's and at least ``least_percent`` of it (none if that is negative),
    as (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Rows without vec_id, label or vector, and vectors that hold nulls, NaN or
    infinities or have 2^31 times the length of a scaled unit, take no
    part. Shorter vectors count as filled up with zeros. Of rows with one
    vec_id, that with the smallest label and vector counts. Other columns are ignored. No rows or no anchors give no rows.
    """
    marked = vectors.select("vec_id", "label", "embedding", F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    rows = stored(scaled_vectors(marked, scale), "scaled-vectors")
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")
    tiles = stored(tiled(rows, max(positives + 1, negatives)), "trees")
    window = lambda wish, low, high: F.struct(wish.cast("long").alias("wish"), low.cast("long").alias("low"), high.cast("long").alias("high"))
    anything = F.array(window(F.lit(0), F.lit(-2**62), F.lit(2**62)))
    liked = stored(_search_all(tiles, anchors.withColumn("windows", anything), positives, True), "positives")
    least = F.ceil(F.col("score").cast("decimal(20,0)") * least_percent / 100)
    windows = (liked.where("score >= 0").groupBy(F.col("anchor_id").alias("vec_id"))
               .agg(F.collect_list(window(F.col("vec_id"), least, F.col("score"))).alias("windows")))
    found = _search_all(tiles, anchors.join(windows, "vec_id"), negatives, False)
    pairs = liked.select("anchor_id", F.col("vec_id").alias("wish"), F.col("score").alias("positive_score"))
    return found.join(pairs, ["anchor_id", "wish"]).select(
        "anchor_id", F.col("wish").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
        F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
