"""The netting plan stays in the JVM, pushes the snapshot filter into the scan and
does not grow with the number of horizons or lines."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from stocknet.plans import daily_run
from stocknet.sources.tables import PlanningTables
from tests import planning_fixture as fx
from tests.test_netting_cases import golden_tables


@pytest.fixture()
def tables(spark, tmp_path):
    return PlanningTables(spark, golden_tables(spark, str(tmp_path)))


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_no_python_or_cartesian_steps(tables):
    text = plan_text(daily_run.positions_for(tables, fx.AS_OF))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_snapshot_filter_reaches_the_scan(tables):
    text = plan_text(daily_run.positions_for(tables, fx.AS_OF))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", text)
    assert any("EqualTo(snapshot_date," in p for p in pushed)


def test_scans_do_not_grow_with_horizons(tables):
    few = plan_text(daily_run.positions_for(tables, fx.AS_OF, (3, 5, 10)))
    many = plan_text(daily_run.positions_for(tables, fx.AS_OF, tuple(range(1, 16))))
    assert few.count("Scan parquet") == many.count("Scan parquet")


def test_scans_do_not_grow_with_lines(spark, tmp_path):
    one = [("L", "d1", ["KA7"], ["ZX"], ["0701"], False, None)]
    many = one + [(f"L{i}", "d1", ["KA7"], [f"ZX {i}"], ["0701"], False, None) for i in range(5)] \
        + [("K", "d2", ["KA7"], ["ZX"], ["0702"], True, "8100")]
    texts = []
    for n, rules in enumerate((one, many)):
        root = fx.write_tables(spark, str(tmp_path / str(n)), open_orders=[fx.order(1, "100001", "1", "05.01.2024")],
                               order_items=[fx.item(1, "8100")], line_rules=rules)
        texts.append(plan_text(daily_run.positions_for(PlanningTables(spark, root), fx.AS_OF)))
    assert texts[0].count("Scan parquet") == texts[1].count("Scan parquet")
