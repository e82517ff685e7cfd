"""Worked values of the planning reports, on one small made-up day."""

from __future__ import annotations

from decimal import Decimal

import pytest

from stocknet import jobs
from stocknet.plans.daily_run import run_departments
from stocknet.sources.tables import PlanningTables
from tests import planning_fixture as fx


@pytest.fixture()
def root(spark, tmp_path):
    spark.conf.set("stocknet.as_of", fx.AS_OF.isoformat())
    yield fx.write_tables(
        spark, str(tmp_path / "tables"),
        open_orders=[fx.order(1, "100001", "30", "17.01.2024"), fx.order(2, "100001", "12", "18.01.2024", descr="ZX later"),
                     fx.order(3, "100002", "8", "10.01.2024", descr="ZX beta")],
        order_items=[fx.item(1, "8100"), fx.item(2, "8100"), fx.item(3, "8100", "E")],
        safety_stock=[fx.safety(1, "100001", "8100", 10.0), fx.safety(2, "100004", "8100", 20.0, "ZX delta")],
        # The first row of a material counts; one without containers covers nothing.
        kanban=[(1, "100001", 2.0, 10.0, "alpha"), (2, "100001", 9.0, 9.0, "alpha"), (3, "100004", 0.0, 5.0, "delta")],
        stock=[fx.stock(1, "100001", "8100", "0701", 15.0), fx.stock(2, "100002", "8100", "0701", 3.0, "3", "10")],
        transit=[fx.transit(1, 1, "100001", "8100", 4.0)],
        line_rules=[("L", "d1", ["KA7"], ["ZX"], ["0701"], True, "8100"), ("W", "weld", ["KA7"], ["ZX"], ["0701"], False, None)])
    spark.conf.unset("stocknet.as_of")


def values(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_kanban_cycles_are_added_to_safety_stock(spark, root):
    assert values(jobs.add_kanban_safety(spark, root), "src_row", "safety_stock", "kanban_quantity", "effective_safety") == [
        (1, 10, 20, 30), (2, 20, 0, 20)]


def test_kanban_covers_part_of_a_shortage(spark, root):
    (row,) = jobs.plant_kanban_demand(spark, root).collect()
    # 42 ordered less 15 in stock and 4 on the way; the line is short of 5 more for the special order.
    assert tuple(row)[:-1] == ("L", "100001", "8100", Decimal(42), Decimal(23), Decimal(20), Decimal(20), Decimal(3))
    assert row["share_of_line"] == pytest.approx(20 / 28)


def test_supply_is_balanced_against_demand_by_department(spark, root):
    assert values(jobs.plant_supply_balance(spark, root), "department", "mat_number", "plant", "demand", "free_stock",
                  "free_transit", "net") == [
        ("d1", "100001", "8100", 42, 15, 4, 23), ("d1", "100002", "8100", 8, 0, 0, 8),
        ("weld", "100001", "8100", 42, 15, 0, 27), ("weld", "100002", "8100", 8, 0, 0, 8)]


def test_details_take_the_text_of_the_first_order(spark, root):
    table = jobs.planner_detail_table(spark, root).where("line = 'L'")
    assert values(table, "mat_number", "mat_description", "special_stock_indicator", "to_be_produced_all") == [
        ("100001", "ZX alpha", "general_stock", 53), ("100002", "ZX beta", "E", 5), ("100004", "ZX delta", "general_stock", 20)]


def test_one_department_runs_alone(spark, root, tmp_path):
    (row,) = jobs.department_run_entry(spark, root).collect()
    assert tuple(row) == (fx.AS_OF, "weld", "W", 32, 32, 5, 5, 32)
    unknown = run_departments(PlanningTables(spark, root), fx.AS_OF, str(tmp_path / "positions"), str(tmp_path / "history"), ["nobody"])
    assert unknown.isEmpty()
    assert not (tmp_path / "positions").exists() and not (tmp_path / "history").exists()
