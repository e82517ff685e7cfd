"""Netting on hand-built inputs: a worked planning case and rules that are easy to get wrong."""

from __future__ import annotations

from decimal import Decimal

import pytest

from stocknet import jobs
from stocknet.operators.schedule import UnroutableOrdersError
from tests import planning_fixture as fx


@pytest.fixture()
def as_of(spark):
    spark.conf.set("stocknet.as_of", fx.AS_OF.isoformat())
    yield fx.AS_OF
    spark.conf.unset("stocknet.as_of")


def golden_tables(spark, folder):
    return fx.write_tables(
        spark, folder,
        open_orders=[
            fx.order(1, "100001", "250,000", "05.01.2024"),          # overdue
            fx.order(2, "100001", "1.200,500", "15.01.2024"),        # exactly on the 5-day cutoff
            fx.order(3, "100001", "30", "17.01.2024"),               # to 0450: dispatched 01-12
            fx.order(4, "100002", "8", "25.01.2024", descr="ZX beta"),  # special, to 8230: dispatched 01-19
            fx.order(5, "100002", "5", "00.00.0000", descr="ZX beta"),  # undated, same plant
            fx.order(6, "100001", "abc", "09.01.2024"),              # quantity counts as 0
            fx.order(7, "100001", "70", "09.01.2024", ctrl="XXX"),   # unknown controller: dropped
            fx.order(8, "100001", "80", "09.01.2024"),               # no order item: dropped
            fx.order(9, "100003", "90", "09.01.2024", descr="Q4 gamma"),  # not in the line
        ],
        order_items=[fx.item(1, "8100"), fx.item(2, "8100"), fx.item(3, "0450"), fx.item(4, "8230", "E"),
                     fx.item(5, "8100"), fx.item(6, "8100"), fx.item(7, "8100"), fx.item(9, "8100")],
        safety_stock=[fx.safety(1, "100001", "8100", 50.0), fx.safety(2, "100004", "8100", 20.0, "ZX delta"),
                      fx.safety(3, "990001", "8100", 99.0, "ZX dummy")],
        transit=[fx.transit(1, 1, "100001", "8100", 40.0), fx.transit(2, 2, "100001", "8100", -5.0),
                 fx.transit(3, 3, "100002", "8230", 3.0, "E"), fx.transit(4, 4, "100001", "0450", 12.0)],
        po_links=[fx.link(3, 4)],
        stock=[fx.stock(1, "100001", "8100", "0701", 100.0), fx.stock(2, "100001", "8100", "0702", 60.0),
               fx.stock(3, "100001", "8100", "0001", 999.0), fx.stock(4, "100001", "0450", "0701", 4.0),
               fx.stock(5, "100002", "8100", "0701", 2.0, "4", "10"), fx.stock(6, "100004", "8100", "FG7", 5.0)])


def test_golden_positions(spark, tmp_path, as_of):
    root = golden_tables(spark, str(tmp_path))
    rows = {(r["mat_number"], r["delivery_plant"]): r for r in jobs.net_positions(spark, root).collect()}
    assert set(rows) == {("100001", "0450"), ("100001", "8100"), ("100002", "8230"), ("100002", "8100"),
                         ("100004", "8100")}
    expected = {
        ("100001", "0450"): ("grouped_orders", 30, 0, 0, 4, 26, 26, 0, 26, 26),
        ("100001", "8100"): ("grouped_orders", 1450.5, 50, 40, 160, 1300.5, 1250.5, 50, 1250.5, 1250.5),
        ("100002", "8230"): ("0000000004", 8, 0, 3, 2, 3, 3, 0, 0, 3),
        ("100002", "8100"): ("grouped_orders", 5, 0, 0, 0, 5, 5, 0, 0, 0),
        ("100004", "8100"): ("general_stock_position", 0, 20, 0, 5, 15, 0, 0, 0, 0),
    }
    cols = ["customer_order_number", "orders_quantity", "safety_stock", "transit_quantity", "stock_quantity",
            "to_be_produced_all", "to_be_produced_gr_c", "to_be_produced_gr_c_3_days",
            "to_be_produced_gr_c_5_days", "to_be_produced_gr_c_10_days"]
    for key, values in expected.items():
        got = tuple(rows[key][c] for c in cols)
        want = (values[0], *[Decimal(str(v)).quantize(Decimal("0.001")) for v in values[1:]])
        assert got == want, key


def test_golden_kpis(spark, tmp_path, as_of):
    root = golden_tables(spark, str(tmp_path))
    (row,) = jobs.department_kpis(spark, root).collect()
    assert (row["orders_level_all"], row["orders_level_gr_c"], row["orders_level_gr_c_3"],
            row["orders_level_gr_c_5"], row["orders_level_gr_c_10"]) == (1349, 1284, 50, 1276, 1279)
    assert row["run_date"] == fx.AS_OF


def kpi_all(spark, root):
    (row,) = [r for r in jobs.department_kpis(spark, root).collect() if r["line"] == "L"]
    return row["orders_level_all"]


def single(spark, tmp_path, **tables):
    return kpi_all(spark, fx.write_tables(spark, str(tmp_path), **tables))


GENERAL = dict(open_orders=[fx.order(1, "100001", "10", "05.01.2024")], order_items=[fx.item(1, "8100")])
SPECIAL = dict(open_orders=[fx.order(1, "100001", "10", "05.01.2024")], order_items=[fx.item(1, "8100", "E")])


def test_repeated_order_rows_count_once_per_row(spark, tmp_path, as_of):
    orders = [fx.order(1, "100001", "10", "05.01.2024"), fx.order(1, "100001", "5", "05.01.2024")]
    assert single(spark, tmp_path, open_orders=orders, order_items=[fx.item(1, "8100")]) == 15


def test_several_bound_transit_rows_are_summed_first(spark, tmp_path, as_of):
    transit = [fx.transit(1, 1, "100001", "8100", 4.0, "E"), fx.transit(2, 2, "100001", "8100", 3.0, "E")]
    assert single(spark, tmp_path, **SPECIAL, transit=transit, po_links=[fx.link(1, 1), fx.link(2, 1)]) == 3


def test_several_bound_stock_rows_are_summed_first(spark, tmp_path, as_of):
    stock = [fx.stock(1, "100001", "8100", "0701", 4.0, "1", "10"),
             fx.stock(2, "100001", "8100", "0702", 3.0, "0000000001", "000010")]
    assert single(spark, tmp_path, **SPECIAL, stock=stock) == 3


def test_unlinked_bound_transit_pools_with_free_transit(spark, tmp_path, as_of):
    transit = [fx.transit(1, 1, "100001", "8100", 5.0), fx.transit(2, 2, "100001", "8100", 2.0, "E")]
    assert single(spark, tmp_path, safety_stock=[fx.safety(1, "100001", "8100", 20.0)], transit=transit) == 13


def test_free_transit_needs_a_safety_row(spark, tmp_path, as_of):
    assert single(spark, tmp_path, **GENERAL, transit=[fx.transit(1, 1, "100001", "8100", 4.0)]) == 10


def test_bound_transit_of_a_general_item_counts(spark, tmp_path, as_of):
    transit = [fx.transit(1, 1, "100001", "8100", 4.0, "E")]
    assert single(spark, tmp_path, **GENERAL, transit=transit, po_links=[fx.link(1, 1)]) == 6


def test_only_first_kanban_row_counts_at_the_kanban_plant(spark, tmp_path, as_of):
    rules = [("L", "d1", ["KA7"], ["ZX"], ["0701"], True, "0450")]
    kanban = [(1, "100001", 2.0, 10.0, "x"), (2, "100001", 3.0, 10.0, "x")]
    assert single(spark, tmp_path, safety_stock=[fx.safety(1, "100001", "0450", 5.0)], kanban=kanban,
                  line_rules=rules) == 25


def test_stock_bound_to_a_general_item_is_not_counted(spark, tmp_path, as_of):
    stock = [fx.stock(1, "100001", "8100", "0701", 4.0, "1", "10")]
    assert single(spark, tmp_path, **GENERAL, stock=stock) == 10


def test_transit_linked_to_two_items_credits_both(spark, tmp_path, as_of):
    orders = [fx.order(1, "100001", "10", "05.01.2024"), fx.order(2, "100001", "10", "05.01.2024")]
    items = [fx.item(1, "8100", "E"), fx.item(2, "8100", "E")]
    transit = [fx.transit(1, 1, "100001", "8100", 4.0, "E")]
    assert single(spark, tmp_path, open_orders=orders, order_items=items, transit=transit,
                  po_links=[fx.link(1, 1), fx.link(1, 2), fx.link(1, 2)]) == 12


def test_line_without_positions_reports_zeros(spark, tmp_path, as_of):
    rules = list(fx.DEFAULT_RULES) + [("EMPTY", "d1", ["ZZZ"], ["none"], ["0701"], False, None)]
    root = fx.write_tables(spark, str(tmp_path), **GENERAL, line_rules=rules)
    rows = {r["line"]: r for r in jobs.department_kpis(spark, root).collect()}
    assert rows["EMPTY"]["orders_level_all"] == 0 and rows["L"]["orders_level_all"] == 10


def test_unroutable_order_stops_the_run_before_writing(spark, tmp_path, as_of):
    root = fx.write_tables(spark, str(tmp_path / "in"), open_orders=[fx.order(1, "100001", "10", "05.01.2024")],
                           order_items=[fx.item(1, "9999")])
    spark.conf.set("stocknet.output.dir", str(tmp_path / "out"))
    try:
        with pytest.raises(UnroutableOrdersError):
            jobs.department_kpis(spark, root)
    finally:
        spark.conf.unset("stocknet.output.dir")
    assert not (tmp_path / "out").exists() or not any((tmp_path / "out").rglob("*.parquet"))


def test_more_supply_never_raises_a_kpi(spark, tmp_path, as_of):
    base = golden_tables(spark, str(tmp_path / "a"))
    before = {r["line"]: r for r in jobs.department_kpis(spark, base).collect()}["L"]
    extra = spark.read.parquet(f"{base}/stock.parquet").unionByName(
        spark.createDataFrame([fx.stock(99, "100001", "8100", "0701", 500.0)], spark.read.parquet(
            f"{base}/stock.parquet").schema))
    extra.write.mode("overwrite").parquet(str(tmp_path / "stock_more"))
    more = golden_tables(spark, str(tmp_path / "b"))
    spark.read.parquet(str(tmp_path / "stock_more")).write.mode("overwrite").parquet(f"{more}/stock.parquet")
    after = {r["line"]: r for r in jobs.department_kpis(spark, more).collect()}["L"]
    for k in ("orders_level_all", "orders_level_gr_c", "orders_level_gr_c_3", "orders_level_gr_c_5",
              "orders_level_gr_c_10"):
        assert after[k] <= before[k]
    assert after["orders_level_gr_c_3"] <= after["orders_level_gr_c_5"] <= after["orders_level_gr_c_10"] \
        <= after["orders_level_gr_c"] <= after["orders_level_all"]


def test_idle_supply_in_the_worked_case(spark, tmp_path, as_of):
    root = golden_tables(spark, str(tmp_path))
    got = [(r["source"], r["mat_number"], r["plant"], r["quantity"]) for r in jobs.idle_free_stock(spark, root).collect()]
    # Free transit at 0450 meets a pool without a safety row, so the netting ignores it.
    assert got == [("transit", "100001", "0450", Decimal("12.000"))]
