"""Serving orders and moving stock, checked by the laws that tie them to the netted positions."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from decimal import Decimal

from stocknet import jobs
from stocknet.plans.supply_use import peg_supply_to_orders
from tests import planning_fixture as fx


def test_short_orders_add_up_to_their_position(spark, data_dir):
    root = str(data_dir / "sf0.001")
    orders = {(r["line"], r["src_row"]): r["special_stock_indicator"] for r in jobs.filter_line_orders(spark, root).collect()}
    pegged = jobs.peg_supply_to_orders(spark, root).collect()
    assert len(pegged) == len(orders)
    short = defaultdict(Decimal)
    for r in pegged:
        general = orders[r["line"], r["src_row"]] == "general_stock"
        item = (None, None) if general else (r["customer_order_number"], r["customer_order_position"])
        short[(r["line"], r["mat_number"], r["delivery_plant"], *item)] += r["short_quantity"]
    for p in jobs.net_positions(spark, root).where("orders_quantity > 0").collect():
        number = p["customer_order_number"] if p["customer_order_position"] else None
        key = (p["line"], p["mat_number"], p["delivery_plant"], number, p["customer_order_position"])
        assert short[key] == p["to_be_produced_gr_c"], key


def test_supply_serves_a_busy_position_in_order_of_dispatch(spark):
    quantities = [(i * 7) % 5 for i in range(300)]
    # One position of 300 rows, a third of them undated and a third due on one day; one with negative supply.
    days = [None if i % 3 == 0 else date(2024, 1, 9) if i % 3 == 1 else date(2024, 1, 10 + i % 7) for i in range(300)]
    rows = [("L", "A" if i < 290 else "B", "P", f"{i // 4:03d}", "10", "general_stock", i, days[i], Decimal(q)) for i, q in enumerate(quantities)]
    orders = spark.createDataFrame(rows, "line string, mat_number string, delivery_plant string, customer_order_number string, "
                                   "customer_order_position string, special_stock_indicator string, src_row long, dispatch_date date, "
                                   "orders_quantity decimal(18,3)")
    supply = {"A": Decimal(333), "B": Decimal(-4)}
    positions = spark.createDataFrame(
        [("L", m, "P", "grouped_orders", None, s, Decimal(0)) for m, s in supply.items()],
        "line string, mat_number string, delivery_plant string, customer_order_number string, customer_order_position string, "
        "stock_quantity decimal(18,3), transit_quantity decimal(18,3)")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that a position spans ranges
    try:
        got = {r["src_row"]: r["short_quantity"] for r in peg_supply_to_orders(orders, positions).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    left, first = dict(supply), set()
    for r in sorted(rows, key=lambda r: (r[1], r[7] or date.max, r[3], r[6])):
        # What was short before the position began falls on its first order.
        before = max(Decimal(0), -left[r[1]]) if r[1] in first else Decimal(0)
        first.add(r[1])
        left[r[1]] -= r[8]
        assert got.pop(r[6]) == max(Decimal(0), -left[r[1]]) - before
    assert not got


def test_spare_stock_goes_where_a_route_leads(spark, tmp_path):
    spark.conf.set("stocknet.as_of", fx.AS_OF.isoformat())
    try:
        root = fx.write_tables(
            spark, str(tmp_path), open_orders=[fx.order(1, "100001", "30", "17.01.2024"), fx.order(2, "100001", "5", "17.01.2024")],
            order_items=[fx.item(1, "8230"), fx.item(2, "8100")], safety_stock=[fx.safety(1, "100001", "8100", 10.0)],
            stock=[fx.stock(1, "100001", "8100", "0701", 35.0), fx.stock(2, "100001", "8100", "0001", 99.0)],
            transit=[fx.transit(1, 1, "100001", "8230", 4.0)])
        (row,) = jobs.propose_stock_transfers(spark, root).collect()
    finally:
        spark.conf.unset("stocknet.as_of")
    # 35 in stock less 5 ordered and 10 safety; 30 ordered less 4 on the way; Friday's leg arrives before Monday's.
    assert tuple(row) == ("100001", "8100", "8230", Decimal(20), Decimal(26), Decimal(20), date(2024, 1, 17))
