"""Streams over exports that arrive in several files; all rows are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from stocknet.streaming import order_stream

SCHEMA = ("receiver string, mat_number string, mat_description string, customer_order_number string, customer_order_position string, "
          "mrp_controller string, orders_quantity string, dispatch_date_original string, exported_at timestamp, snapshot_date date, src_row long")


@pytest.fixture()
def arrive(spark, scratch):
    """Lands (snapshot day of March 2026, material, quantity) rows, each in a file of its own, and gives the stream over all files."""
    def land(name: str, *rows: tuple[int, str, str]):
        for i, (day, material, quantity) in enumerate(rows):
            row = ("R", material, "M", "1", "10", "P", quantity, "01.04.2026", datetime(2026, 3, day), date(2026, 3, day), i)
            spark.createDataFrame([row], SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in/{name}")
        return order_stream.order_stream(spark, f"{scratch}/in/*", spark.createDataFrame([], SCHEMA).schema)
    return land


def test_export_in_many_files_is_one_batch(spark, scratch, arrive):
    lines = order_stream.distinct_export_lines(arrive("a", (2, "A", "1"), (2, "A", "1"), (2, "B", "1"), (2, "A", "1")))
    order_stream.start_update_log(lines, f"{scratch}/state", f"{scratch}/out").awaitTermination()
    assert [p.name for p in scratch.glob("out/batch=*")] == ["batch=0"]
    found = order_stream.read_update_log(spark, f"{scratch}/out", order_stream.DEDUPE_KEY).collect()
    assert sorted((r["mat_number"], r["n_copies"]) for r in found) == [("A", 3), ("B", 1)]


def test_rows_that_arrive_together_are_judged_by_one_watermark(spark, scratch, arrive):
    """The late row of the 2nd comes with the 4th, whose own rows must not close the 2nd before it; the one with the 5th is too late."""
    for name, rows in {"a": [(2, "A", "1")], "b": [(4, "A", "7"), (2, "A", "2")], "c": [(5, "A", "8"), (2, "A", "4")]}.items():
        closed = order_stream.daily_demand_with_watermark(arrive(name, *rows))
        order_stream.start_closed_days(closed, f"{scratch}/state", f"{scratch}/out").awaitTermination()
    found = spark.read.parquet(f"{scratch}/out").collect()
    assert [(r["snapshot_date"].day, r["orders_quantity"], r["n_rows"]) for r in sorted(found)] == [(2, 3, 2), (4, 7, 1)]


def test_running_demand_takes_one_batch_for_each_arrival(spark, scratch, arrive):
    for name, rows in {"a": [(2, "A", "1"), (2, "A", "2"), (2, "B", "5")], "b": [(3, "A", "4"), (2, "A", "8")]}.items():
        demand = order_stream.running_demand(arrive(name, *rows))
        order_stream.start_update_log(demand, f"{scratch}/state", f"{scratch}/out").awaitTermination()
    assert sorted(p.name for p in scratch.glob("out/batch=*")) == ["batch=0", "batch=1"]
    found = order_stream.read_update_log(spark, f"{scratch}/out", ["snapshot_date", "mat_number"]).collect()
    assert sorted((r["snapshot_date"].day, r["mat_number"], r["orders_quantity"], r["n_rows"]) for r in found) == [
        (2, "A", 11, 3), (2, "B", 5, 1), (3, "A", 4, 1)]


def test_closed_days_keep_their_own_number_of_state_partitions(spark, scratch, arrive):
    before = spark.conf.get(order_stream.SHUFFLE_PARTITIONS)
    for name, rows in {"a": [(2, "A", "1")], "b": [(4, "A", "7"), (2, "A", "2")]}.items():
        closed = order_stream.daily_demand_with_watermark(arrive(name, *rows))
        order_stream.start_closed_days(closed, f"{scratch}/state", f"{scratch}/out", partitions=3).awaitTermination()
    assert len(list(scratch.glob("state/state/0/[0-9]*"))) == 3 and spark.conf.get(order_stream.SHUFFLE_PARTITIONS) == before
    assert [(r["snapshot_date"].day, r["orders_quantity"]) for r in spark.read.parquet(f"{scratch}/out").collect()] == [(2, 3)]


def test_state_partitions_follow_the_expected_rows(spark):
    cores = spark.sparkContext.defaultParallelism
    assert order_stream.state_partitions(spark, 0) == order_stream.state_partitions(spark, 1000) == cores
    assert order_stream.state_partitions(spark, (cores + 1) * order_stream.ROWS_PER_STATE_PARTITION + 1) == cores + 2


def test_running_demand_keeps_its_own_number_of_state_partitions(spark, scratch, arrive):
    before = spark.conf.get(order_stream.SHUFFLE_PARTITIONS)
    for name, rows in {"a": [(2, "A", "1"), (2, "B", "5")], "b": [(2, "A", "8")]}.items():
        demand = order_stream.running_demand(arrive(name, *rows))
        order_stream.start_update_log(demand, f"{scratch}/state", f"{scratch}/out", partitions=3).awaitTermination()
    assert len(list(scratch.glob("state/state/0/[0-9]*"))) == 3 and spark.conf.get(order_stream.SHUFFLE_PARTITIONS) == before
    found = order_stream.read_update_log(spark, f"{scratch}/out", ["snapshot_date", "mat_number"]).collect()
    assert sorted((r["mat_number"], r["orders_quantity"]) for r in found) == [("A", 9), ("B", 5)]
