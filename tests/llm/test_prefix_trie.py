"""Prefix tries of made-up conversations against a dictionary of all prefixes."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np

from stocknet.llm.prefix_trie import PerfectSlots, ends_digests, prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]


def expected(conversations):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        ends[turns].append(conv)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[x] for x in below) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[x] for x in below)
    ids = lambda node: ",".join(map(str, sorted(ends[node])))
    return {(min(members[n]), len(n), min(members[n[:-1]]) if n else None, len(members[n]), len(children[n]), leaves[n], saved[n],
             sha256(ids(n).encode()).hexdigest()) for n in members}


def test_trie_matches_all_prefixes(spark):
    draw = random.Random(5)
    texts = ["", "yes", "no", "käse", "a b", "word " * 3_000]
    conversations = {i * 37 - 400: tuple(("user" if k % 2 == 0 else "bot", draw.choice(texts)) for k in range(draw.randint(1, 6)))
                     for i in range(300)}
    conversations |= {9_000 + i: (("user", "hello"), ("bot", "hi")) for i in range(50)}
    conversations[20_000] = tuple(("user", str(k % 3)) for k in range(400))
    conversations[20_001] = (("", ""), ("user", ""), ("", "yes"))
    rows = [(c, k if k else None, role or None, text or None, 1, "x") for c, turns in conversations.items()
            for k, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "lost", 1, "x")]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int, a string")
    alone = {-7_000: (), 20_002: ()}
    named = spark.createDataFrame([(c,) for c in [*alone, 20_000]], "conv_id long")
    for others, more in ((None, {}), (named, alone)):
        got = [tuple(r[c] for c in COLUMNS) for r in prefix_trie(turns, others).collect()]
        assert len(got) == len(set(got)) and set(got) == expected(conversations | more)


def test_repeated_rows_are_repeated_turns(spark):
    turns = spark.createDataFrame([(1, 1, "user", "a")] * 2 + [(2, 1, "user", "a")], "conv_id long, turn int, role string, text string")
    got = {tuple(r[c] for c in COLUMNS) for r in prefix_trie(turns).collect()}
    assert got == expected({1: (("user", "a"),) * 2, 2: (("user", "a"),)})


def test_empty_table(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).isEmpty()


def test_lists_of_one_node_are_hashed_across_their_parts(spark):
    ids = [*range(-9_000, 9_000, 2), 2**40]
    paths = spark.createDataFrame([(i, [5], [6]) for i in ids], "conv_id long, a array<long>, b array<long>")
    assert [r["ends_sha256"] for r in ends_digests(paths).collect()] == [sha256(",".join(map(str, ids)).encode()).hexdigest()]


def test_perfect_hash_numbers_each_key_once_and_knows_strangers():
    keys = np.random.default_rng(1).integers(-2**63, 2**63 - 1, (2, 5_000))
    keys[0, :100] = 7  # keys that differ in one half only
    slots = PerfectSlots(*keys)
    assert sorted(slots.of(*keys)) == list(range(5_000))
    assert (slots.of(keys[0], keys[1] + 1) == -1).all()
