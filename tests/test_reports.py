"""Reports without reference SQL, checked against exact or brute-force answers."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from stocknet import jobs
from stocknet.plans import reports
from stocknet.sources.tables import PlanningTables


def test_distinct_order_estimates_within_five_percent(spark, data_dir):
    root = str(data_dir / "sf0.01")
    est = {(r["snapshot_date"], r["mat_number"]): r["n_orders_estimate"]
           for r in jobs.approx_distinct_orders(spark, root).collect()}
    exact = {(r["snapshot_date"], r["mat_number"]): r["n"] for r in
             PlanningTables(spark, root).open_orders.where(F.col("mat_number").isNotNull())
             .groupBy("snapshot_date", "mat_number").agg(F.count_distinct("customer_order_number").alias("n"))
             .collect()}
    assert est.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(est[key] - n) <= 0.05 * n, key


def test_lead_time_quantiles_within_rank_error(spark, data_dir):
    root = str(data_dir / "sf0.01")
    as_of = jobs.DEFAULT_AS_OF
    leads = defaultdict(list)
    for r in jobs.prepare_orders(spark, root).where(F.col("dispatch_date").isNotNull()).collect():
        leads[r["production_site"]].append((r["dispatch_date"] - as_of).days)
    got = {r["production_site"]: r for r in jobs.approx_lead_time_quantiles(spark, root).collect()}
    assert got.keys() == leads.keys()
    for site, values in leads.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[site][col]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            # Some rank of value v lies within 0.01 * n of q * n.
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (site, q, v)


def test_horizon_what_if_matches_daily_kpis(spark, data_dir):
    root = str(data_dir / "sf0.001")  # one line has no positions here
    what_if = {(r["line"], r["h"]): r["orders_level_gr_c_h"] for r in jobs.kpis_by_horizon(spark, root).collect()}
    daily = {r["line"]: r for r in jobs.department_kpis(spark, root).collect()}
    assert len(what_if) == 12 * 15
    for line, row in daily.items():
        for h in (3, 5, 10):
            assert what_if[(line, h)] == row[f"orders_level_gr_c_{h}"]
        series = [what_if[(line, h)] for h in range(1, 16)]
        assert series == sorted(series)


def test_forecast_recovers_a_linear_trend(spark):
    start = date(2026, 3, 2)
    days = [start + timedelta(days=i) for i in range(7) if (start + timedelta(days=i)).weekday() < 5]
    rows = [(d, "M1", float(10 + 2 * (d - start).days)) for d in days] + [(start, "M2", 4.0)]
    daily = spark.createDataFrame(rows, "snapshot_date date, mat_number string, orders_quantity double")
    out = {(r["mat_number"], r["step"]): r for r in reports.demand_forecast(daily, steps=2).collect()}
    first = out[("M1", 1)]
    assert first["forecast_date"] == date(2026, 3, 9)
    assert abs(first["forecast_quantity"] - (10 + 2 * 7)) < 1e-9
    # M2 left the book after the first day: its forecast still follows the last snapshot, and falls to nothing.
    assert (out[("M2", 2)]["forecast_date"], out[("M2", 2)]["forecast_quantity"]) == (date(2026, 3, 10), 0.0)


def test_kpi_trend_deltas(spark):
    rows = [(date(2024, 1, 8), "d", "L", 10, 5, 0, 0, 0), (date(2024, 1, 9), "d", "L", 7, 6, 0, 0, 0),
            (date(2024, 1, 9), "d", "M", 3, 3, 0, 0, 0)]
    history = spark.createDataFrame(rows, "run_date date, department string, line string, orders_level_all long, "
                                          "orders_level_gr_c long, a long, b long, c long")
    got = {(r["run_date"], r["line"]): (r["delta_all"], r["delta_gr_c"]) for r in reports.kpi_trend(history).collect()}
    assert got == {(date(2024, 1, 8), "L"): (None, None), (date(2024, 1, 9), "L"): (-3, 1),
                   (date(2024, 1, 9), "M"): (None, None)}


def test_position_changes(spark):
    cols = "line string, mat_number string, delivery_plant string, customer_order_number string, " \
           "customer_order_position string, to_be_produced_gr_c decimal(18,3)"
    d = Decimal
    old = spark.createDataFrame([("L", "m1", "p", "grouped_orders", None, d(5)), ("L", "m2", "p", "o", "10", d(1)),
                                 ("L", "m3", "p", "o", "10", d(2))], cols)
    new = spark.createDataFrame([("L", "m1", "p", "grouped_orders", None, d(5)), ("L", "m2", "p", "o", "10", d(4)),
                                 ("L", "m4", "p", "o", "10", d(2))], cols)
    got = {r["mat_number"]: r["change"] for r in reports.position_changes(old, new).collect()}
    assert got == {"m2": "changed", "m3": "gone", "m4": "new"}
