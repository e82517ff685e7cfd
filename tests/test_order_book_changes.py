"""Comparison of order-book snapshots; all rows are made up for the tests."""

from __future__ import annotations

from datetime import date

from stocknet.plans import order_book


def test_tasks_follow_the_rows(spark, monkeypatch):
    day = lambda n: date(2024, 1, n)
    orders = spark.createDataFrame(
        [(day(8), "1", "10", "2,5"), (day(8), "1", "10", "1"), (day(8), "2", "10", "x"), (day(8), "3", "10", "4"),
         (day(9), "1", "10", "3,5"), (day(9), "2", "10", "1"), (day(11), "3", "10", "4"), (day(11), "1", "10", "1")],
        "snapshot_date date, customer_order_number string, customer_order_position string, orders_quantity string")
    monkeypatch.setattr(order_book, "ROWS_PER_TASK", 2)
    changes = order_book.order_book_changes(orders)
    assert changes.rdd.getNumPartitions() == 5
    assert sorted((r[0].day, r[1], r[3], r[4] and float(r[4]), r[5] and float(r[5])) for r in changes.collect()) == [
        (9, "2", "changed", 0, 1), (9, "3", "closed", 4, None), (11, "1", "changed", 3.5, 1), (11, "2", "closed", 1, None), (11, "3", "new", None, 4)]
