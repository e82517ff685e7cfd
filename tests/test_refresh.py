"""Several dates netted at once, and positions refreshed by what changed, against one full run per date."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from stocknet.operators.schedule import UnroutableOrdersError
from stocknet.plans import daily_run, refresh, reports
from stocknet.sources import sinks
from stocknet.sources.tables import PlanningTables
from tests import planning_fixture as fx

DAY2, DAY3 = date(2024, 1, 9), date(2024, 1, 10)
VALUES = ["department", "line", "mat_number", "delivery_plant", "customer_order_number", "customer_order_position",
          *refresh.QUANTITIES, "to_be_produced_all", "to_be_produced_gr_c"]


def rows(df, columns):
    return sorted((tuple(r) for r in df.select(columns).collect()), key=str)


@pytest.fixture()
def three_days(spark, tmp_path):
    """Made-up orders: a pool that grows, shrinks and goes, a special item that pauses, stock and transit that move."""
    due = "05.01.2024"
    site, other = fx.DEFAULT_SITE, fx.OTHER_PLANT
    orders = [fx.order(1, "100001", "10", due), fx.order(2, "100001", "7", due), fx.order(3, "100002", "4", due), fx.order(5, "100005", "1", due),
              fx.order(1, "100001", "10", due, snapshot=DAY2), fx.order(2, "100001", "9", due, snapshot=DAY2), fx.order(4, "100003", "5", due, snapshot=DAY2),
              fx.order(1, "100001", "10", due, snapshot=DAY3), fx.order(3, "100002", "4", due, snapshot=DAY3), fx.order(4, "100003", "5", due, snapshot=DAY3)]
    orders = [(k, *o[1:]) for k, o in enumerate(orders)]
    loc = fx.DEFAULT_RULES[0][4][0]
    return PlanningTables(spark, fx.write_tables(
        spark, str(tmp_path / "in"), open_orders=orders,
        order_items=[fx.item(1, site), fx.item(2, site), fx.item(3, site, "E"), fx.item(4, other), fx.item(5, site)],
        safety_stock=[fx.safety(1, "100001", site, 2.0), fx.safety(2, "100004", site, 6.0), fx.safety(3, "100005", site, 1.0)],
        transit=[fx.transit(1, 1, "100001", site, 3.0), fx.transit(2, 2, "100002", site, 1.0, "E"), fx.transit(3, 2, "100002", site, 1.0, "E", snapshot=DAY3),
                 fx.transit(4, 3, "100003", other, 2.0, "E", snapshot=DAY2), fx.transit(5, 3, "100003", other, 1.5, "E", snapshot=DAY3)],
        po_links=[fx.link(2, 3), fx.link(3, 4)],
        stock=[fx.stock(1, "100001", site, loc, 3.0), fx.stock(2, "100001", site, loc, 1.0, snapshot=DAY2), fx.stock(3, "100004", site, loc, 2.0, snapshot=DAY3)]))


def test_refreshed_positions_are_those_of_full_runs(tmp_path, three_days):
    t, dates = three_days, daily_run.snapshot_dates(three_days)
    together = daily_run.positions_by_date(t, dates).persist()
    path = str(tmp_path / "refreshed")
    assert refresh.refresh_positions(t, path, stop_after=1) == dates[:1]
    assert refresh.refresh_positions(t, path) == dates[1:] and refresh.refresh_positions(t, path) == []
    before = rows(refresh.position_versions(t, path), [*VALUES, "valid_from", "valid_to"])
    refresh.apply_snapshot(t, path, dates[-1], dates[-2])
    versions = refresh.position_versions(t, path)
    assert rows(versions, [*VALUES, "valid_from", "valid_to"]) == before
    for day in dates:
        full = daily_run.positions_for(t, day)
        assert rows(together.where(F.col("run_date") == F.lit(day)), full.columns) == rows(full, full.columns)
        valid = versions.where((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day))))
        assert rows(valid, VALUES) == rows(full, VALUES)
    together.unpersist()
    counts = {r["applied"]: (r["n_recomputed"], r["n_changed"]) for r in refresh.refreshes(t, path).collect()}
    assert counts == {fx.AS_OF: (4, 4), DAY2: (4, 4), DAY3: (4, 4)}


def test_snapshots_are_compared_in_one_pass_that_keeps_only_changes(spark, three_days):
    """The first order stays the same, so only its first date lists it; free stock and transit do not change order items."""
    t, dates = three_days, daily_run.snapshot_dates(three_days)
    changes = refresh.snapshot_changes(t, spark.createDataFrame([], refresh.LOG_SCHEMA), dates, None)
    found = changes.items.select("run_date", "customer_order_number", F.col("old.orders_quantity").cast("int"), F.col("new.orders_quantity").cast("int"))
    one, two, three, four, five = (fx.order_key(n)[0] for n in range(1, 6))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        (fx.AS_OF, one, None, 10), (fx.AS_OF, two, None, 7), (fx.AS_OF, three, None, 4), (fx.AS_OF, five, None, 1),
        (DAY2, two, 7, 9), (DAY2, three, 4, None), (DAY2, four, None, 5), (DAY2, five, 1, None),
        (DAY3, two, 9, None), (DAY3, three, None, 4), (DAY3, four, 5, 5)], key=str)


def explained(before, after):
    """The seven amounts of one line, position by position."""
    key = lambda r: (r["mat_number"], r["delivery_plant"], r["customer_order_position"] and r["customer_order_number"], r["customer_order_position"])
    short = lambda demand, stock, transit: max(0, demand["orders_quantity"] - stock["stock_quantity"] - transit["transit_quantity"])
    old, new = {key(r): r for r in before}, {key(r): r for r in after}
    both = [(old[k], new[k]) for k in old.keys() & new.keys()]
    return (sum(short(r, r, r) for r in before), sum(short(new[k], new[k], new[k]) for k in new.keys() - old.keys()),
            -sum(short(old[k], old[k], old[k]) for k in old.keys() - new.keys()),
            sum(short(n, o, o) - short(o, o, o) for o, n in both), sum(short(n, n, o) - short(n, o, o) for o, n in both),
            sum(short(n, n, n) - short(n, n, o) for o, n in both), sum(short(r, r, r) for r in after))


def test_changes_are_explained_step_by_step(three_days):
    t, dates = three_days, daily_run.snapshot_dates(three_days)
    found = reports.explain_kpi_changes(daily_run.positions_by_date(t, dates, ()), t.line_rules, dates).collect()
    full = [daily_run.positions_for(t, day).collect() for day in dates]
    assert {r["run_date"]: tuple(r)[2:] for r in found} == {DAY2: explained(*full[:2]), DAY3: explained(*full[1:])}
    assert all(sum(r[2:8]) == r["gr_c"] for r in found) and any(r["from_transit"] for r in found) and any(r["from_stock"] for r in found)


def test_a_date_that_cannot_be_netted_stops_the_work_and_leaves_no_trace(spark, tmp_path):
    site = fx.DEFAULT_SITE
    t = PlanningTables(spark, fx.write_tables(
        spark, str(tmp_path / "in"), order_items=[fx.item(1, site), fx.item(2, "9999")],
        open_orders=[fx.order(1, "100001", "10", "05.01.2024"), (7, *fx.order(2, "100001", "7", "05.01.2024", snapshot=DAY2)[1:])]))
    path, paths = str(tmp_path / "refreshed"), [str(tmp_path / x) for x in ("history", "positions", "log")]
    with pytest.raises(UnroutableOrdersError):
        refresh.refresh_positions(t, path)
    assert [r["applied"] for r in refresh.refreshes(t, path).collect()] == [fx.AS_OF]
    with pytest.raises(UnroutableOrdersError):
        daily_run.backfill_kpi_history(t, *paths)
    assert {r["run_date"] for r in sinks.read_history(spark, paths[0]).collect()} == {fx.AS_OF} == daily_run.finished_dates(spark, paths[2])


def test_backfill_keeps_sums_by_order_item_and_every_order_without_a_route(spark, tmp_path):
    """Made-up orders: two rows of one item, and two items without a line, of which only one can be back-scheduled."""
    site, due = fx.DEFAULT_SITE, "05.01.2024"
    t = PlanningTables(spark, fx.write_tables(
        spark, str(tmp_path / "in"), order_items=[fx.item(1, site), fx.item(2, site), fx.item(3, "9999")],
        open_orders=[fx.order(1, "100001", "10", due), fx.order(1, "100001", "5", due), fx.order(2, "100001", "7", due, descr="other"),
                     fx.order(3, "100001", "7", due, descr="other")]))
    kept = daily_run.items_by_date(t, [fx.AS_OF], (), flag="stuck")
    assert rows(kept, ["line", "delivery_plant", "orders_quantity", "stuck"]) == [("L", site, 15, False), (None, "9999", 7, True)]
    with pytest.raises(UnroutableOrdersError):
        daily_run.backfill_kpi_history(t, *[str(tmp_path / x) for x in ("history", "positions", "log")])
