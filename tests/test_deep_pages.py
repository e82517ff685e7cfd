"""Pages deep in a table against the same slice of a sorted list."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from stocknet.sources import tables


def test_deep_pages_hold_the_rows_of_a_sorted_list(spark, monkeypatch):
    monkeypatch.setattr(tables, "DEEP_PAGE", 0)
    monkeypatch.setattr(tables, "KEY_RANGES", 9)
    draw = random.Random(2)
    # Made-up keys: none, repeated, dense, and at both ends of what a long holds.
    keys = [None] * 3 + [-2**63, 2**63 - 1] + [5] * 20 + list(range(100, 300)) + [draw.randint(-10**12, 10**12) for _ in range(100)]
    draw.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "src_row long").coalesce(2).cache()
    ordered = sorted(keys, key=lambda k: (k is not None, k or 0))
    for skip, limit in ((1, 4), (3, 1), (60, 10), (150, 7), (200, 0), (320, 50), (400, 5)):
        got = [r["src_row"] for r in tables.scan_table_slice(df, [], skip=skip, limit=limit).collect()]
        assert sorted(got, key=lambda k: (k is not None, k or 0)) == ordered[skip:skip + limit if limit else None], (skip, limit)


def test_a_page_at_a_million_reads_only_its_own_rows(spark):
    df = spark.range(3_000_000).select((F.col("id") * 7).alias("src_row"), "id")
    near, skip = tables._near_page(df, "src_row", 1_000_000, 100)
    assert (near.count(), skip) == (100, 0)
    page = tables.scan_table_slice(df, ["id"], skip=1_000_000, limit=100).collect()
    assert [r["id"] for r in page] == list(range(1_000_000, 1_000_100))
