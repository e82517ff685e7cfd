"""Mixing sources to target weights by budgets that run down a tree.

The tree's levels are columns of the documents, such as domain, language and
source. A token budget is divided among the children of each node in
proportion to their weights. A child cannot take more than its documents give
within ``max_epochs`` repetitions; what it leaves goes to its siblings, and
only what they cannot take either is missing one level up. Each leaf then
reads its documents in a seeded order, epoch after epoch, until its budget is
spent. Only built-in column functions are used.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocknet.llm.storage import stored

MAX_EPOCHS = 4
SEED = 17
#: Documents among which a leaf's last one is found by sorting; more are narrowed down by their draws first.
SORTED_ROWS = 10_000
#: Bits of a draw by which each narrowing divides.
DRAW_BITS, BIN_BITS = 60, 10


def word_count(text: Column) -> Column:
    """Words of a text, the default measure of its tokens."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+"), "")).cast("long")


def _node(levels: list[str]) -> Column:
    return F.to_json(F.array(*[F.col(x) for x in levels]), {"ignoreNullFields": "false"})


def _weight(node: Column, weights: Mapping[tuple, float]) -> Column:
    """The weight set for a node's path, else 1."""
    if not weights:
        return F.lit(1.0)
    table = F.create_map(*[F.lit(x) for path, w in weights.items() for x in
                           (json.dumps(list(path), ensure_ascii=False, separators=(",", ":")), float(w))])
    return F.coalesce(table[node], F.lit(1.0))


def share_budget(children: DataFrame) -> DataFrame:
    """Budget of each row of ``children`` (parent, parent_budget, node, weight, capacity).

    Every round gives the open children of a parent what remains by weight and
    closes those that it fills, until no more are filled. Returns node and budget.
    """
    state = children.withColumn("full", (F.col("weight") <= 0) | (F.col("capacity") <= 0))
    while True:
        rate = state.groupBy("parent").agg(
            ((F.max("parent_budget") - F.sum(F.when(F.col("full") & (F.col("weight") > 0), F.col("capacity")).otherwise(0.0)))
             / F.nullif(F.sum(F.when(~F.col("full"), F.col("weight")).otherwise(0.0)), F.lit(0.0))).alias("rate"))
        offered = state.join(stored(rate, "rates"), "parent", "left").withColumn(
            "offer", F.coalesce("rate", F.lit(0.0)) * F.col("weight"))
        filled = ~F.col("full") & (F.col("capacity") <= F.col("offer"))
        state = stored(offered.withColumn("filled", filled).withColumn("full", F.col("full") | F.col("filled")), "budgets")
        if state.where("filled").isEmpty():
            budget = F.when(F.col("weight") <= 0, 0.0).when(F.col("full"), F.col("capacity")).otherwise(F.col("offer"))
            return state.select("node", budget.alias("budget"))
        state = state.select(children.columns + ["full"])


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: Mapping[tuple, float], target: float | None,
                 max_epochs: int) -> DataFrame:
    """``leaves`` (the levels and ``tokens``) with the ``budget`` of each."""
    # What a weight of 0 leaves out, on any level, gives nothing; its share goes to others.
    wanted = F.least(F.lit(1.0), *[_weight(_node(levels[:depth]), weights) for depth in range(1, len(levels) + 1)]) > 0
    leaves = leaves.withColumn("capacity", F.when(wanted, F.col("tokens") * float(max_epochs)).otherwise(0.0))
    total = F.sum("tokens") if target is None else F.lit(float(target))
    above = leaves.agg(F.least(total, F.sum("capacity")).alias("budget")).select(F.lit("[]").alias("node"), "budget")
    for depth in range(1, len(levels) + 1):
        node = _node(levels[:depth])
        parent = _node(levels[:depth - 1]) if depth > 1 else F.lit("[]")
        children = leaves.groupBy(node.alias("node"), parent.alias("parent")).agg(F.sum("capacity").alias("capacity"))
        budgets = above.select(F.col("node").alias("parent"), F.col("budget").alias("parent_budget"))
        above = share_budget(stored(children.join(budgets, "parent")
                                    .withColumn("weight", _weight(F.col("node"), weights)), "children"))
    return leaves.withColumn("node", _node(levels)).join(above, "node")


def _draw(seed: int) -> Column:
    """A row's place in its leaf's order of the epoch, from 0 to 2^DRAW_BITS - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "epoch", "row_key"), 64 - DRAW_BITS)


def _cutoffs(rows: DataFrame, leaves: DataFrame) -> DataFrame:
    """First draw that no longer fits the ``rest`` of each leaf; rows (node, tokens, draw)."""
    before = Window.partitionBy("node").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    open_leaves = leaves.select("node", F.col("rest").cast("double"), F.lit(0).cast("long").alias("prefix"))
    width = DRAW_BITS
    while width > 0:
        inside = (rows.join(open_leaves, "node").where(F.shiftright("draw", width) == F.col("prefix")))
        most = inside.groupBy("node").count().agg(F.max("count")).first()[0] or 0
        step = width if most <= SORTED_ROWS else min(BIN_BITS, width)
        width -= step
        bins = (inside.groupBy("node", "rest", F.shiftright("draw", width).alias("place")).agg(F.sum("tokens").alias("tokens"))
                .withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0))))
        # The bin in which the budget runs out; a leaf with room for all of its rows has none.
        last = F.min(F.when(F.col("before") + F.col("tokens") > F.col("rest"), F.struct("place", "before")))
        open_leaves = stored(bins.groupBy("node", "rest").agg(last.alias("last")).where("last IS NOT NULL")
                             .select("node", (F.col("rest") - F.col("last.before")).alias("rest"),
                                     F.col("last.place").alias("prefix")), "cutoffs")
    return open_leaves.select("node", F.col("prefix").alias("cutoff"))


def mix_sources(docs: DataFrame, levels: Mapping[str, str], weights: Mapping[tuple, float] | None = None,
                target: float | None = None, tokens: Column | None = None, max_epochs: int = MAX_EPOCHS,
                seed: int = SEED) -> DataFrame:
    """The documents of a weighted mix, each with ``copies``: how often the mix repeats it.

    ``levels`` names the tree's levels from the top and says how to compute
    them in SQL; ``weights`` maps paths such as ``("web", "en")`` to weights (1 where
    unset, 0 to leave out). ``target`` is the mix's size in ``tokens`` (words by
    default), or the size of ``docs``. A leaf takes the longest run of its
    seeded order that fits its budget. Null levels form nodes of their own;
    texts without tokens come with their leaf's full epochs; rows that repeat
    doc_id and text are drawn together. ``copies`` replaces a column of that name.
    """
    names = list(levels)
    tree = F.struct(*[F.expr(sql).cast("string").alias(name) for name, sql in levels.items()])
    tokens = word_count(F.col("text")) if tokens is None else tokens
    key = F.xxhash64("doc_id", "text")
    rows = stored(docs.select(tree.alias("tree"), tokens.alias("tokens"), key.alias("row_key"))
                  .select("tree.*", "tokens", "row_key"), "mix-rows")
    leaves = leaf_budgets(rows.groupBy(names).agg(F.sum("tokens").alias("tokens")), names, weights or {}, target,
                          max_epochs)
    # A hair of tolerance keeps a budget of whole epochs whole after divisions.
    epoch = F.floor(F.try_divide("budget", "tokens") + 1e-9)
    leaves = stored(leaves.withColumn("epoch", F.coalesce(epoch, F.lit(0)).cast("long"))
                    .withColumn("rest", F.greatest(F.lit(0.0), F.col("budget") - F.col("epoch") * F.col("tokens")) + 1e-6)
                    .select("node", "epoch", "rest"), "leaves")
    drawn = (rows.withColumn("node", _node(names)).join(leaves.select("node", "epoch"), "node")
             .select("node", "tokens", _draw(seed).alias("draw")))
    cut = stored(leaves.join(_cutoffs(drawn, leaves), "node", "left")
                 .select("node", "epoch", F.coalesce("cutoff", F.lit(1 << DRAW_BITS)).alias("cutoff")), "leaf-plans")
    plan = cut.select(F.struct("node", "epoch", "cutoff").alias("__plan"))
    placed = (docs.drop("copies").withColumns({"__tree": tree, "__key": key})
              .withColumn("__node", F.to_json(F.array(*[F.col(f"__tree.{n}") for n in names]))))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "__plan.epoch", "__key"), 64 - DRAW_BITS)
    copies = F.col("__plan.epoch") + (draw < F.col("__plan.cutoff")).cast("long")
    return (placed.join(plan, F.col("__node") == F.col("__plan.node")).withColumn("copies", copies)
            .where("copies > 0").drop("__tree", "__key", "__node", "__plan"))
