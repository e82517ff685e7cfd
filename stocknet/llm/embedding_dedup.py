"""Near-duplicate embeddings through an inverted multi-index.

The two halves of the vectors have a codebook each; a pair of codewords is a
cell of the index. Every vector lies in one cell and searches the cells around
it, nearest first, along two sequences of codewords. How far it must go is
measured when the index is fitted: far enough to meet the target share of
neighbours that lie exactly at the similarity threshold. All candidates are
verified with the full vectors. Vectors of different lengths have an index each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocknet.llm.components import Forest, connected_components
from stocknet.llm.storage import stored

#: Vectors on which the codebooks are fitted at most; every vector is indexed.
SAMPLE = 10_000
#: Vectors per cell that the codebooks' size aims at, and their largest size.
CELL_VECTORS, MAX_WORDS = 512, 512
ROUNDS = 8
#: Share of the neighbours at the threshold that the search must meet.
TARGET_RECALL = 0.995
#: Vectors compared with as many others at a time; larger cells are split.
BLOCK = 1_024


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = np.asarray(vectors, dtype=float)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _distances(x: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.maximum((x**2).sum(axis=1)[:, None] - 2 * x @ words.T + (words**2).sum(axis=1), 0)


def _codebook(x: np.ndarray, size: int, random: np.random.Generator) -> np.ndarray:
    """Codewords by k-means."""
    words = x[random.choice(len(x), size, replace=False)]
    for _ in range(ROUNDS):
        home = _distances(x, words).argmin(axis=1)
        sums, counts = np.zeros_like(words), np.bincount(home, minlength=size)
        np.add.at(sums, home, x)
        words = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], words)
    return np.unique(words, axis=0)


@dataclass(frozen=True)
class MultiIndex:
    first: np.ndarray
    second: np.ndarray
    reach: float  # squared distance to the farthest cells worth a visit

    def _halves(self, x: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each half: the home codeword and the squared distance to the region of every codeword."""
        middle = x.shape[1] // 2
        for part, words in ((x[:, :middle], self.first), (x[:, middle:], self.second)):
            far = _distances(part, words)
            home = far.argmin(axis=1)
            apart = np.sqrt(_distances(words, words))[home]
            border = (far - far.min(axis=1, keepdims=True)) / np.maximum(2 * apart, 1e-12)
            yield home, np.where(apart > 0, border**2, 0)

    def cells(self, x: np.ndarray) -> np.ndarray:
        (a, _), (b, _) = self._halves(x)
        return a * len(self.second) + b

    def distance(self, x: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Squared distance from each vector to the region of one cell."""
        (_, a), (_, b) = self._halves(x)
        row = np.arange(len(x))
        return a[row, cells // len(self.second)] + b[row, cells % len(self.second)]

    def visits(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``x`` and the cells they visit, nearest first.

        Both halves have their codewords in a sequence from the nearest
        outward. For each of the first half, the next codeword of the second
        half is the only open pair; every turn takes each row's nearest one.
        """
        (_, a), (_, b) = self._halves(x)
        near_a, near_b = a.argsort(axis=1, kind="stable"), b.argsort(axis=1, kind="stable")
        a, b = np.take_along_axis(a, near_a, 1), np.take_along_axis(b, near_b, 1)
        b = np.pad(b, ((0, 0), (0, 1)), constant_values=np.inf)
        open_pairs, following = a + b[:, :1], np.zeros(a.shape, dtype=int)
        rows, cells, row = [np.zeros(0, int)], [np.zeros(0, int)], np.arange(len(x))
        while len(row):
            i = open_pairs[row].argmin(axis=1)
            near = open_pairs[row, i] <= self.reach
            row, i = row[near], i[near]
            j = following[row, i]
            rows.append(row)
            cells.append(near_a[row, i] * len(self.second) + near_b[row, j])
            following[row, i] += 1
            open_pairs[row, i] = a[row, i] + b[row, j + 1]
        return np.concatenate(rows), np.concatenate(cells)


def fit_index(sample: np.ndarray, total: int, threshold: float, target_recall: float = TARGET_RECALL,
              seed: int = 3) -> MultiIndex:
    """An index for ``total`` vectors from a sample of unit vectors."""
    random = np.random.default_rng(seed)
    size = int(np.clip(np.sqrt(total / CELL_VECTORS), 1, min(MAX_WORDS, len(sample))))
    middle = sample.shape[1] // 2
    index = MultiIndex(_codebook(sample[:, :middle], size, random), _codebook(sample[:, middle:], size, random), 0.0)
    # Neighbours exactly at the threshold, in random directions.
    x = sample[:2_000]
    aside = random.normal(size=x.shape)
    aside -= (aside * x).sum(axis=1, keepdims=True) * x
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    neighbours = threshold * x + np.sqrt(1 - threshold**2) * aside
    needed = np.quantile(index.distance(x, index.cells(neighbours)), target_recall)
    return MultiIndex(index.first, index.second, float(needed) + 1e-9)


def fit_indexes(sample: Iterable[np.ndarray], totals: dict[int, int], threshold: float, target_recall: float) -> dict[int, tuple[int, MultiIndex]]:
    """For each length of vectors in ``sample``: the number of its first cell and its index; ``totals`` has how many there are."""
    by_length: dict[int, list[np.ndarray]] = {}
    for vector in sample:
        by_length.setdefault(len(vector), []).append(vector)
    indexes, first = {}, 0
    for length, vectors in sorted(by_length.items()):
        index = fit_index(unit_rows(np.stack(vectors)), totals[length], threshold, target_recall)
        indexes[length] = first, index
        first += len(index.first) * len(index.second)
    return indexes


def _compare(cell: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links between a cell's members and the vectors that visit it; members visit their own cell too.

    Gives rows (a, b, links): edges that connect what is linked, with null
    links, and with null b how many vectors each node is linked to.
    """
    member = cell["member"].to_numpy()
    nodes, copies, x = cell["node"].to_numpy(), cell["copies"].to_numpy(), unit_rows(np.stack(cell["embedding"]))
    once = ~cell["inside"].to_numpy()[~member][:, None] | (nodes[~member][:, None] > nodes[member])
    near = (x[~member] @ x[member].T >= threshold) & once
    forest = Forest()
    for q, m in zip(*np.nonzero(near)):
        forest.link(int(nodes[~member][q]), int(nodes[member][m]))
    counts = pd.DataFrame({"a": np.concatenate([nodes[~member], nodes[member]]),
                           "links": np.concatenate([near @ copies[member], copies[~member] @ near])})
    edges = forest.edges()
    return pd.concat([edges.assign(links=None), counts[counts["links"] > 0].assign(b=None)])[["a", "b", "links"]].astype("Int64")


def embedding_groups(vectors: DataFrame, threshold: float = 0.9, target_recall: float = TARGET_RECALL) -> DataFrame:
    """Links and group of every row of ``vectors`` (vec_id, embedding).

    Returns vec_id, ``n_links`` (other vectors with a cosine of at least
    ``threshold``), ``component_id`` (the smallest vec_id that links reach) and
    ``kept`` (the two are equal). Vectors that are null, empty, all zero, or
    hold nulls, NaN or infinities link with nothing, and no vector links with
    one of another length. Equal vectors are compared once and count with their number. Rows
    that repeat a vec_id count as one vector; rows without one link with
    nothing and have no group. No rows give no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    nodes = stored(usable.distinct().groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "distinct-vectors")
    sample = nodes.orderBy(F.xxhash64("node"), "node").limit(SAMPLE).select("embedding").toPandas()["embedding"]
    sampled = F.size("embedding").isin(sorted({len(x) for x in sample}))
    totals = {n: count for n, count in nodes.where(sampled).groupBy(F.size("embedding")).count().collect()}
    indexes = spark.sparkContext.broadcast(fit_indexes(sample, totals, threshold, target_recall))

    def places(vectors: pd.Series) -> tuple[np.ndarray, list[np.ndarray]]:
        """Own cell of vectors of one length, and the cells that each visits; of two cells' vectors only one side visits the other."""
        length = len(vectors.iloc[0])
        if length not in indexes.value:  # too rare for the sample: all of them share a cell
            return np.full(len(vectors), -length), [np.array([-length])] * len(vectors)
        first, index = indexes.value[length]
        x = unit_rows(np.stack(vectors))
        home = index.cells(x)
        row, cell = index.visits(x)
        visits = (home[row] == cell) | ((home[row] < cell) ^ ((home[row] + cell) % 2 == 1))
        row, cell = row[visits], cell[visits] + first
        order = row.argsort(kind="stable")
        return home + first, np.split(cell[order], np.searchsorted(row[order], np.arange(1, len(x))))

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, alike in batch.groupby(batch["embedding"].map(len)):
                for at in range(0, len(alike), BLOCK):
                    part = alike.iloc[at:at + BLOCK]
                    home, visited = places(part["embedding"])
                    yield part.assign(home=home, visited=pd.Series(visited, index=part.index, dtype=object))

    kind = dict(nodes.dtypes)["embedding"]
    homes = stored(nodes.mapInPandas(placed, f"embedding {kind}, node long, copies long, home long, visited array<long>"),
                   "placed-vectors")
    in_cell = lambda cell, is_member: F.struct(cell.alias("cell"), F.lit(is_member).alias("member"))
    visits = (homes.select("embedding", "node", "copies", "home", F.inline(F.concat(
        F.array(in_cell(F.col("home"), True)), F.transform("visited", lambda cell: in_cell(cell, False)))))
        .withColumn("inside", F.col("cell") == F.col("home")).drop("home"))
    blocks = lambda is_member: F.ceil(F.count(F.when(F.col("member") == is_member, 1)) / BLOCK).cast("int")
    large = stored(visits.groupBy("cell").agg(blocks(True).alias("members"), blocks(False).alias("visitors"))
                   .where("members > 1 OR visitors > 1"), "large-cells")
    own, other = F.coalesce(F.when(F.col("member"), F.col("members")).otherwise(F.col("visitors")), F.lit(1)), F.coalesce(
        F.when(F.col("member"), F.col("visitors")).otherwise(F.col("members")), F.lit(1))
    dealt = (visits.join(large, "cell", "left").withColumn("own", F.pmod(F.xxhash64("node"), own).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.greatest(other, F.lit(1)) - 1))))
    unit = F.struct("cell", F.when(F.col("member"), F.col("own")).otherwise(F.col("other")).alias("members"),
                    F.when(F.col("member"), F.col("other")).otherwise(F.col("own")).alias("visitors"))
    found = stored(dealt.select(unit.alias("unit"), "embedding", "node", "copies", "member", "inside").groupBy("unit")
                   .applyInPandas(lambda cell: _compare(cell, threshold), "a long, b long, links long"), "vector-links")
    groups = connected_components(found.where("b IS NOT NULL").select("a", "b"))
    links = found.where("b IS NULL").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    known = stored(nodes.join(links, "node", "left").join(groups, "node", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id")), "vector-groups")
    matched = rows.join(known, (rows["embedding"] == known["embedding"]) & rows["vec_id"].isNotNull(), "left")
    return (matched.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                           F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))
