"""Order exports read by many tasks against Spark's own reader, which gives a whole file to one task."""

from __future__ import annotations

import random

import pytest

from stocknet.sources.csv_export import read_order_export

COLUMNS = ["item", "note", "amount"]


@pytest.fixture()
def tiny_splits(spark):
    """Splits of a few lines each."""
    for name, value in (("maxPartitionBytes", "97b"), ("openCostInBytes", "0")):
        spark.conf.set(f"spark.sql.files.{name}", value)
    yield
    for name in ("maxPartitionBytes", "openCostInBytes"):
        spark.conf.unset(f"spark.sql.files.{name}")


def made_up_export(seed: int, breaks: bool, end: str = "\n") -> str:
    """Quoted values with separators, quotes and line breaks, stray quotes, blank lines, and lines with too few or many fields."""
    draw = random.Random(seed)
    value = lambda: "".join(draw.choices(["a", "ß", " ", "0", "7"], k=draw.randint(0, 6)))
    quoted = lambda: '"' + "".join(draw.choices(["b", ";", '""', *["\n"] * breaks, "x y"], k=draw.randint(0, 9))) + '"'
    stray = lambda: "a" + value() + '"' + value()
    lines = ["note;item;amount"]
    for _ in range(150):
        n = draw.choices([3, 2, 4], [20, 1, 1])[0]
        lines.append(";".join(draw.choices([value, quoted, stray], [5, 3, 1])[0]() for _ in range(n)) if draw.random() > 0.05 * breaks else "")
    return end.join(lines) + end * draw.randint(0, 1)


def read_by_one_task(spark, file):
    """(line number, fields, malformed record) by the multi-line reader."""
    found = (spark.read.options(sep=";", header=True, quote='"', escape='"', multiLine=True, nullValue="", emptyValue="",
                                columnNameOfCorruptRecord="bad")
             .schema("note string, item string, amount string, bad string").csv(file).collect())
    return [(i + 1, r["item"], r["note"], r["amount"], r["bad"] is not None) for i, r in enumerate(found)]


@pytest.mark.parametrize("breaks", [False, True])
def test_many_tasks_read_what_one_would(spark, tiny_splits, tmp_path, breaks):
    for seed in range(3):
        (tmp_path / f"{seed}.csv").write_bytes(made_up_export(seed, breaks).encode())
    rows, rejects = read_order_export(spark, str(tmp_path), COLUMNS)
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 30
    fields = ["src_file", "src_row", *COLUMNS]
    got = [(*r, False) for r in rows.select(fields).collect()] + [(*r, True) for r in rejects.select(fields).collect()]
    for seed in range(3):
        mine = sorted(r[1:] for r in got if r[0].endswith(f"/{seed}.csv"))
        assert mine == read_by_one_task(spark, str(tmp_path / f"{seed}.csv"))


def test_a_value_over_many_splits_and_windows_line_ends(spark, tiny_splits, tmp_path):
    long = "\n".join(f"line {i} of a made-up note; with separators" for i in range(40))
    (tmp_path / "a.csv").write_bytes(f'\ufeffitem;note;amount\r\n1;"{long}";5\r\n\r\n2;short;6\r\n3;x\r\n'.encode())
    rows, rejects = read_order_export(spark, str(tmp_path), COLUMNS)
    assert [tuple(r)[1:] for r in rows.orderBy("src_row").collect()] == [(1, "1", long, "5"), (2, "2", "short", "6")]
    assert [(r["src_row"], r["record"], r["item"]) for r in rejects.collect()] == [(3, "3;x", "3")]
    assert rejects.count() == 1


def test_headers_without_rows_and_without_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text("item;note;amount\n")
    rows, rejects = read_order_export(spark, str(tmp_path), COLUMNS)
    assert rows.isEmpty() and rejects.isEmpty()
    (tmp_path / "b.csv").write_text("item;note;note\n1;2;3\n")
    with pytest.raises(ValueError, match="amount"):
        read_order_export(spark, str(tmp_path), COLUMNS)


def test_export_in_parts_is_numbered_throughout(spark, scratch, tiny_splits):
    """The made-up parts differ in length, and one has a value with a line break; only the first has the header."""
    (scratch / "export").mkdir()
    parts = ['note;item;amount\na;1;x\nb;2;x\n', "".join(f"c;{i};x\n" for i in range(3, 60)), '"d\nd";60;x\n', "e;61\nf;62;x\n"]
    for i, text in enumerate(parts):
        (scratch / "export" / f"part-{i:05d}.txt").write_text(text)
    rows, rejects = read_order_export(spark, str(scratch / "export"), COLUMNS, in_parts=True)
    found = sorted((r["src_row"], r["item"], r["note"]) for r in rows.collect())
    assert [(n, item) for n, item, _ in found] == [(n, str(n)) for n in range(1, 63) if n != 61]
    assert found[59][2] == "d\nd" and [(r["src_row"], r["record"]) for r in rejects.collect()] == [(61, "e;61")]
