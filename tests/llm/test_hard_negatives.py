"""Hard negatives against scores of all pairs on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stocknet.llm import hard_negatives
from stocknet.llm.hard_negatives import PackedTree, Tiles, _Best, mine_hard_negatives, search, widest

SCHEMA = "vec_id long, embedding array<double>, label int, score int, tree string, x int"


def expected(rows, anchors, least=80):
    whole = {i: ([math.floor(256 * v) for v in x], label) for i, x, label in rows}
    for a in anchors:
        score = {i: sum(p * q for p, q in zip(x, whole[a][0])) for i, (x, _) in whole.items()}
        first = sorted(whole, key=lambda i: (-score[i], i))
        for p in [i for i in first if whole[i][1] == whole[a][1] and i != a][:5]:
            near = [i for i in first if whole[i][1] != whole[a][1] and least * score[p] <= 100 * score[i] <= 100 * score[p]]
            yield from ((a, p, k + 1, n, score[p], score[n]) for k, n in enumerate(near[:5]))


def vectors(n, dims=6, seed=1):
    random = np.random.default_rng(seed)
    centers = random.normal(size=(5, dims))
    return [(i, [float(v) for v in np.round(centers[i % 5] + random.normal(size=dims), 1)], int(i % 4)) for i in range(n)]


@pytest.mark.parametrize("sizes", [(65_536, 4_096), (100, 7)])
def test_all_hard_negatives_are_found(spark, monkeypatch, sizes):
    for name, value in zip(("TREE_VECTORS", "SEARCHES"), sizes):
        monkeypatch.setattr(hard_negatives, name, value)
    rows = vectors(500)
    rows += [(1_000 + i, rows[3][1], 1 + i % 2) for i in range(300)]  # copies with two labels
    rows += [(2_000, [0.0] * 6, 1), (2_001, rows[0][1][:4], 2), (2_002, [9e4] * 6, 3)]
    bad = [(None, [1.0] * 6, 1), (3_000, None, 1), (3_001, [1.0] * 6, None), (3_002, [1.0, None] * 3, 1),
           (3_003, [math.nan] * 6, 1), (3_004, [math.inf] * 6, 1), (3_005, [1e300] * 6, 1)]
    table = spark.createDataFrame([(*r, 1, "x", 2) for r in [*rows, *bad, *rows[:5]]], SCHEMA)
    got = [tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 40 == 0).collect()]
    assert sorted(got) == sorted(expected(rows, [r[0] for r in rows if r[0] % 40 == 0]))


def test_nothing_to_mine(spark):
    table = spark.createDataFrame([(*r, 1, "x", 2) for r in vectors(20)], SCHEMA)
    assert mine_hard_negatives(table.where("false"), F.col("vec_id") == 1).isEmpty()
    assert mine_hard_negatives(table, F.col("vec_id") == 99).isEmpty()


def test_tiles_and_leaves_are_of_like_size_and_boxes_hold_their_vectors():
    x = np.random.default_rng(2).normal(size=(4_000, 8))
    _, counts = np.unique(Tiles.fit(x, 16, widest(x)).of(x), return_counts=True)
    assert len(counts) == 16 and counts.max() <= 1.1 * counts.min()
    tree = PackedTree(x)
    assert sorted(np.concatenate(tree.below[:tree.n_leaves])) == list(range(4_000))
    low, high = tree.bounds(x[0], np.arange(tree.n_leaves))
    scores = [x[rows] @ x[0] for rows in tree.below[:tree.n_leaves]]
    assert all(a <= s.min() and s.max() <= b for a, b, s in zip(low, high, scores))


def test_search_of_a_deep_tree_leaves_nothing_out(monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF", 4)
    monkeypatch.setattr(hard_negatives, "FANOUT", 3)
    x = np.random.default_rng(3).integers(-5, 6, (900, 4)).astype(float)
    ids, allowed = np.arange(900)[::-1].copy(), np.arange(900) % 3 > 0
    tree = PackedTree(x)
    for query in x[:60]:
        wanted = [_Best(low, high, 5) for low, high in ((-99, 99), (3, 10), (-20, -7), (9, 4))]
        search(tree, x, ids, allowed, query, wanted)
        for w in wanted:
            fits = sorted((-s, i) for s, i, ok in zip(x @ query, ids, allowed) if ok and w.low <= s <= w.high)[:5]
            assert [(-s, i) for s, i in zip(w.scores, w.ids)] == fits
