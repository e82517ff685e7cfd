"""Connected components of a graph whose edges and labels never leave the executors."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocknet.llm.storage import stored


class Forest:
    """Groups of the nodes that one task has linked; ``edges`` ties each node to its group with one edge."""

    def __init__(self) -> None:
        self.up: dict[int, int] = {}

    def root(self, x: int) -> int:
        up = self.up
        while (y := up.get(x, x)) != x:
            up[x] = up.get(y, y)
            x = y
        return x

    def link(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        if a != b:
            self.up[max(a, b)] = min(a, b)

    def edges(self) -> pd.DataFrame:
        return pd.DataFrame({"a": list(self.up), "b": [self.root(x) for x in self.up]}, dtype="int64")


def _digest(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("child", "parent"))).first()
    return tuple(row)


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """Every node of ``links`` with the smallest of itself and its neighbours, as (node, root)."""
    both = links.select(F.inline(F.array(
        F.struct(F.col("child").alias("node"), F.col("parent").alias("other")),
        F.struct(F.col("parent").alias("node"), F.col("child").alias("other")))))
    return both.groupBy("node").agg(F.min("other").alias("other")).select("node", F.least("node", "other").alias("root"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that is not the smallest of its component.

    ``edges`` has two long columns ``a`` and ``b``. The result has one row
    (node, component) for each node but the components' smallest nodes, which
    name them. Null ends and loops are ignored; no edges give no rows.

    Edges are bent toward the smallest neighbour of their lower and then of
    their upper end until every component is a star. A node with very many
    edges costs one partially aggregated minimum and one join against a stored
    table, which Spark broadcasts or splits.
    """
    links = stored(edges.where("a != b").select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent"))
                   .distinct(), "links")
    before, after = None, _digest(links)
    while after != before:
        roots = stored(_smallest_neighbour(links), "roots")
        bent = stored(links.join(roots, links.parent == roots.node)
                      .select("child", F.col("root").alias("parent")).distinct(), "links")
        roots = stored(bent.groupBy("child").agg(F.min("parent").alias("root")), "roots")
        links = stored(bent.join(roots, "child")
                       .select(F.inline(F.array(F.struct("child", F.col("root").alias("parent")),
                                                F.struct(F.col("parent").alias("child"), F.col("root").alias("parent")))))
                       .where("child != parent").distinct(), "links")
        before, after = after, _digest(links)
    return links.select(F.col("child").alias("node"), F.col("parent").alias("component"))
