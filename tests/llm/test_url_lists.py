"""URL lists against a plain loop over all entries, with hosts, parents, folders and whole top-level domains listed."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from stocknet.llm.url_filters import filter_urls


def covers(pattern: str, url: str) -> bool:
    host, _, path = url.removeprefix("http://").partition("/")
    if "/" in pattern:
        return f"{host}/{path}/".startswith(f"{pattern}/")
    return f".{host}".endswith(f".{pattern}")


def test_lists_match_a_loop_over_all_entries(spark):
    draw = random.Random(5)
    day = lambda: datetime(2025, 1, 1) + timedelta(days=draw.randrange(60))
    hosts = [f"{a}{b}.{c}" for a in ("", "www.", "x.y.") for b in ("one", "two", "three") for c in ("test", "example")]
    patterns = [*hosts, "test", "one.test/a", "www.two.example/a/b"]
    entries = list({(name, pattern, when): (name, pattern, draw.random() < 0.6, when) for name, pattern, when in
                    ((draw.choice(("spam", "adult")), draw.choice(patterns), day()) for _ in range(150))}.values())
    asked = [(i, f"http://{draw.choice(hosts)}/{draw.choice(('', 'a', 'a/b', 'ab', 'a/b/c'))}", day(), "clash") for i in range(400)]
    frame = spark.createDataFrame(asked, "id int, url string, fetched_at timestamp, pattern string")
    listed = spark.createDataFrame(entries, "list string, pattern string, listed boolean, changed_at timestamp")
    result = filter_urls(frame.withColumn("part", frame["id"]), listed)
    got = {r["id"]: (r["lists"], r["pattern"], r["part"]) for r in result.collect()}
    assert len(got) == len(asked)
    for i, url, at, _ in asked:
        state = {}
        for name, pattern, on, when in sorted(entries, key=lambda e: e[3]):
            if when <= at and covers(pattern, url):
                state[name, pattern] = on
        assert got[i] == (sorted({name for (name, _), on in state.items() if on}), "clash", i), (url, at)


def test_empty_tables(spark):
    captures = spark.createDataFrame([("http://a.test/", datetime(2025, 1, 1))], "url string, fetched_at timestamp")
    entries = spark.createDataFrame([], "list string, pattern string, listed boolean, changed_at timestamp")
    assert [r["lists"] for r in filter_urls(captures, entries).collect()] == [[]]
    assert filter_urls(captures.where("false"), entries).isEmpty()
