"""Written tables change in one step, wherever a write stops."""

from __future__ import annotations

import pytest

from stocknet.sources.versions import VersionedTable

SCHEMA = "value int, plant string, day date"


class Stopped(Exception):
    pass


def rows(spark, *values):
    return spark.createDataFrame(values, "value int, plant string").selectExpr("value", "plant", "DATE'2024-01-08' AS day")


def content(table):
    schema = table.spark.createDataFrame([], SCHEMA).schema
    found = table.read(schema)
    return [] if found is None else sorted((r["plant"] or "", r["value"]) for r in found.collect())


@pytest.fixture()
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"), ("day", "plant"))


def test_partitions_of_a_write_are_replaced_and_others_stay(spark, table):
    assert table.read() is None and table.version() == 0
    table.replace(rows(spark, (1, "0450"), (2, "0450"), (3, "a/b =c"), (4, None)))
    table.replace(rows(spark, (5, "0450"), (6, "new")))
    assert content(table) == [("", 4), ("0450", 5), ("a/b =c", 3), ("new", 6)]
    assert sorted(r["value"] for r in table.read(version=1).collect()) == [1, 2, 3, 4]
    table.replace(rows(spark, (7, "0450")).where("false"))
    assert table.version() == 2


@pytest.mark.parametrize("step", ["_write", "_publish", "_draft", "_rename"])
@pytest.mark.parametrize("when", ["before", "after"])
def test_a_stopped_write_shows_the_old_table_or_the_new_one(spark, table, monkeypatch, step, when):
    table.replace(rows(spark, (1, "a"), (2, "b")))
    real = getattr(VersionedTable, step)

    def stop(*args):
        if when == "after":
            real(*args)
        raise Stopped

    with monkeypatch.context() as patched:
        patched.setattr(VersionedTable, step, stop)
        with pytest.raises(Stopped):
            table.replace(rows(spark, (3, "a"), (4, "b"), (5, "c")))
    done = when == "after" and step in ("_publish", "_rename")
    assert content(table) == ([("a", 3), ("b", 4), ("c", 5)] if done else [("a", 1), ("b", 2)])
    table.replace(rows(spark, (6, "b")))
    assert content(table) == ([("a", 3), ("b", 6), ("c", 5)] if done else [("a", 1), ("b", 6)])


def test_a_write_that_was_overtaken_keeps_the_other_ones_changes(spark, table, monkeypatch):
    table.replace(rows(spark, (1, "a"), (2, "b")))
    real, overtaken = VersionedTable._draft, []

    def draft(self, text):
        if not overtaken:
            overtaken.append(True)
            table.replace(rows(spark, (3, "a")))
        return real(self, text)

    monkeypatch.setattr(VersionedTable, "_draft", draft)
    table.replace(rows(spark, (4, "b")))
    assert content(table) == [("a", 3), ("b", 4)] and table.version() == 3
