"""Laws of the netting on generated inputs: horizons are nested, splitting a row changes
nothing, and a line netted alone equals its row in the full run."""

from __future__ import annotations

from datetime import date, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stocknet import jobs
from stocknet.operators import netting
from stocknet.plans import daily_run
from stocknet.sources.tables import PlanningTables
from tests import planning_fixture as fx

KPIS = ["orders_level_all", "orders_level_gr_c", "orders_level_gr_c_3", "orders_level_gr_c_5",
        "orders_level_gr_c_10"]
RULES = [("L", "d1", ["KA7"], ["ZX"], ["0701", "0702"], False, None),
         ("M", "d1", ["KA7"], ["ZX a"], ["0701", "0702"], False, None)]

# Generated (made-up) order books: material index, plant, quantity, days from the run date.
orders_strategy = st.lists(
    st.tuples(st.integers(0, 2), st.sampled_from(["8100", "0450"]), st.integers(0, 50), st.integers(-5, 20),
              st.booleans()),
    min_size=1, max_size=8)
stock_strategy = st.lists(st.tuples(st.integers(0, 2), st.sampled_from(["8100", "0450"]), st.integers(0, 40)),
                          max_size=4)


def build(spark, folder, orders, stock, split_stock=False):
    open_orders, items = [], []
    for n, (m, plant, qty, days, bound) in enumerate(orders, start=1):
        due = (fx.AS_OF + timedelta(days=days)).strftime("%d.%m.%Y")
        descr = "ZX a" if m == 0 else "ZX b"
        open_orders.append(fx.order(n, f"10000{m}", str(qty), due, descr=descr))
        items.append(fx.item(n, plant, "E" if bound else ""))
    stock_rows = []
    for k, (m, plant, qty) in enumerate(stock, start=1):
        if split_stock:
            stock_rows.append(fx.stock(2 * k, f"10000{m}", plant, "0701", qty / 2))
            stock_rows.append(fx.stock(2 * k + 1, f"10000{m}", plant, "0702", qty / 2))
        else:
            stock_rows.append(fx.stock(2 * k, f"10000{m}", plant, "0701", float(qty)))
    safety = [fx.safety(1, "100000", "8100", 7.0, "ZX a"), fx.safety(2, "100001", "0450", 3.0, "ZX b")]
    return fx.write_tables(spark, folder, open_orders=open_orders, order_items=items, stock=stock_rows,
                           safety_stock=safety, line_rules=RULES)


def kpis(spark, root, lines=None):
    t = PlanningTables(spark, root)
    rules = daily_run.select_lines(t.line_rules, lines=lines)
    positions = daily_run.positions_for(t, fx.AS_OF, netting.DEFAULT_HORIZONS, rules)
    return {r["line"]: tuple(r[k] for k in KPIS) for r in netting.line_kpis(positions, rules, fx.AS_OF).collect()}


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(orders=orders_strategy, stock=stock_strategy)
def test_netting_laws(spark, tmp_path_factory, orders, stock):
    base = str(tmp_path_factory.mktemp("base"))
    split = str(tmp_path_factory.mktemp("split"))
    whole = kpis(spark, build(spark, base, orders, stock))
    for all_, gr_c, h3, h5, h10 in whole.values():
        assert 0 <= h3 <= h5 <= h10 <= gr_c <= all_
    assert kpis(spark, build(spark, split, orders, stock, split_stock=True)) == whole
    assert kpis(spark, base, lines=["M"]) == {"M": whole["M"]}


def test_run_date_setting_moves_the_snapshot(spark, tmp_path):
    later = date(2024, 1, 9)
    root = fx.write_tables(spark, str(tmp_path), open_orders=[fx.order(1, "100000", "5", "05.01.2024"),
                                                              fx.order(2, "100000", "9", "05.01.2024", snapshot=later)],
                           order_items=[fx.item(1, "8100"), fx.item(2, "8100")], line_rules=RULES)
    spark.conf.set("stocknet.as_of", later.isoformat())
    try:
        rows = {r["line"]: r["orders_level_all"] for r in jobs.department_kpis(spark, root).collect()}
    finally:
        spark.conf.unset("stocknet.as_of")
    assert rows == {"L": 9, "M": 9}
