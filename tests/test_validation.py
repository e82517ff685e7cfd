"""Order validation on hand-built rows: every reason, in order, and route checks."""

from __future__ import annotations

from stocknet.operators import demand
from stocknet.plans import audits
from stocknet.sources.tables import PlanningTables, scan_snapshot
from tests import planning_fixture as fx


def test_quarantine_lists_every_reason_in_order(spark, tmp_path):
    # Made-up order rows, each broken in a different way.
    orders = [fx.order(1, "100001", "10", "05.01.2024"),            # clean
              fx.order(2, "", "abc", "31.02.2024"),                  # no material, bad quantity, bad date
              fx.order(3, "100001", "10", "05.01.2024", ctrl=None),  # unknown controller, no item
              fx.order(4, "100001", "1.5", "5.1.2024", ctrl="l1k"),  # lower-case controller is unknown
              fx.order(5, "100001", "7", "TBD")]                     # blank plant, bad date
    later_copy = (50, *fx.item(5, "8100")[1:])   # loaded after the blank-plant copy, so it loses
    items = [fx.item(1, "8100"), fx.item(2, "8100"), fx.item(4, "8100"), fx.item(5, " "), later_copy]
    t = PlanningTables(spark, fx.write_tables(spark, str(tmp_path), open_orders=orders, order_items=items))
    got = {r["src_row"]: r["reasons"] for r in
           audits.quarantine_bad_orders(scan_snapshot(t.open_orders, fx.AS_OF), t.order_items, t.site_map).collect()}
    assert got == {2: ["no_material", "bad_quantity", "bad_date"],
                   3: ["unknown_controller", "no_order_item"],
                   4: ["unknown_controller"],
                   5: ["no_plant", "bad_date"]}


def test_route_check_prefers_missing_route(spark, tmp_path):
    orders = [fx.order(1, "100001", "10", "05.01.2024"),   # 8100 -> 8230, routed
              fx.order(2, "100001", "10", "TBD"),          # 8100 -> 8230, no date
              fx.order(3, "100001", "10", "TBD"),          # 8100 -> 9999, no route and no date
              fx.order(4, "100001", "10", "TBD")]          # same plant: no date needed
    items = [fx.item(1, "8230"), fx.item(2, "8230"), fx.item(3, "9999"), fx.item(4, "8100")]
    t = PlanningTables(spark, fx.write_tables(spark, str(tmp_path), open_orders=orders, order_items=items))
    got = {r["src_row"]: r["reason"] for r in
           demand.validate_routes(scan_snapshot(t.open_orders, fx.AS_OF), t.order_items, t.site_map,
                                  t.route_legs).collect()}
    assert got == {2: "no_date", 3: "no_route"}
