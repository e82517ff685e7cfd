"""Written outputs survive reruns and stops: no duplicates, no partial dates, same final state."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from stocknet.plans import daily_run, order_book
from stocknet.sources import sinks
from stocknet.sources.csv_export import ORDER_EXPORT_COLUMNS, read_order_export
from stocknet.sources.tables import PlanningTables
from stocknet.streaming import order_stream
from tests import planning_fixture as fx
from tests.compare import assert_same_rows


def two_day_tables(spark, folder):
    day2 = date(2024, 1, 9)
    return fx.write_tables(
        spark, folder,
        open_orders=[fx.order(1, "100001", "10", "05.01.2024"), fx.order(2, "100001", "7", "05.01.2024"),
                     fx.order(3, "100001", "4", "05.01.2024", snapshot=day2),
                     fx.order(4, "100001", "6", "05.01.2024", snapshot=day2)],
        order_items=[fx.item(n, "8100") for n in (1, 2, 3, 4)],
        stock=[fx.stock(1, "100001", "8100", "0701", 3.0), fx.stock(2, "100001", "8100", "0701", 1.0, snapshot=day2)])


def test_rerun_replaces_history_and_positions(spark, tmp_path):
    t = PlanningTables(spark, two_day_tables(spark, str(tmp_path / "in")))
    pos, hist = str(tmp_path / "positions"), str(tmp_path / "history")
    for d in (fx.AS_OF, date(2024, 1, 9), date(2024, 1, 9)):
        daily_run.run_departments(t, d, pos, hist)
    history = sinks.read_history(spark, hist).collect()
    assert sorted((r["run_date"], r["line"], r["orders_level_all"]) for r in history) == \
        [(fx.AS_OF, "L", 14), (date(2024, 1, 9), "L", 9)]
    positions = sinks.read_positions(spark, pos).collect()
    assert [(r["line"], r["orders_quantity"]) for r in positions] == [("L", 10)]


def test_backfill_resumes_after_a_stop(spark, tmp_path):
    t = PlanningTables(spark, two_day_tables(spark, str(tmp_path / "in")))
    a = [str(tmp_path / "a" / x) for x in ("history", "positions", "log")]
    assert daily_run.backfill_kpi_history(t, *a) == [fx.AS_OF, date(2024, 1, 9)]
    b = [str(tmp_path / "b" / x) for x in ("history", "positions", "log")]
    assert daily_run.backfill_kpi_history(t, *b, stop_after=1) == [fx.AS_OF]
    assert daily_run.backfill_kpi_history(t, *b) == [date(2024, 1, 9)]
    assert daily_run.backfill_kpi_history(t, *b) == []
    cols = sinks.history_schema().fieldNames()
    assert_same_rows([r.asDict() for r in sinks.read_history(spark, b[0]).collect()],
                     [r.asDict() for r in sinks.read_history(spark, a[0]).collect()], cols)


def test_order_book_merge_resumes_and_reapplies_nothing(spark, tmp_path):
    orders = PlanningTables(spark, two_day_tables(spark, str(tmp_path / "in"))).open_orders
    full = order_book.merge_order_book(spark, orders, str(tmp_path / "a")).collect()
    order_book.merge_order_book(spark, orders, str(tmp_path / "b"), stop_after=1)
    resumed = order_book.merge_order_book(spark, orders, str(tmp_path / "b")).collect()
    again = order_book.merge_order_book(spark, orders, str(tmp_path / "b")).collect()
    cols = order_book.BOOK_SCHEMA.fieldNames()
    assert_same_rows([r.asDict() for r in resumed], [r.asDict() for r in full], cols)
    assert_same_rows([r.asDict() for r in again], [r.asDict() for r in full], cols)
    closed = {r["customer_order_number"]: r["closed_on"] for r in full}
    assert closed["0000000001"] == date(2024, 1, 9) and closed["0000000003"] is None


def test_order_export_binds_by_header_and_rejects_bad_lines(spark, tmp_path):
    # Made-up export lines, including a short line and a quoted separator.
    text = ("mat_number;receiver;orders_quantity;customer_order_number;customer_order_position;"
            "mrp_controller;dispatch_date_original;mat_description\n"
            "0100001;0700000001;1.200,5;0000000001;000010;KA7;05.01.2024;ZX alpha \n"
            "0100002;0700000002;3\n"
            '0100003;;7;0000000003;000010;KA7;;"ZX ; ""quoted"""\n')
    folder = tmp_path / "export"
    folder.mkdir()
    (folder / "orders.csv").write_text(text, encoding="utf-8")
    rows, rejects = read_order_export(spark, str(folder))
    got = {r["src_row"]: r for r in rows.collect()}
    assert set(got) == {1, 3}
    assert got[1]["mat_number"] == "0100001" and got[1]["mat_description"] == "ZX alpha "
    assert got[1]["orders_quantity"] == "1.200,5"
    assert got[3]["receiver"] is None and got[3]["mat_description"] == 'ZX ; "quoted"'
    assert [r["src_row"] for r in rejects.collect()] == [2]


def test_stream_restart_counts_each_row_once(spark, tmp_path):
    orders = PlanningTables(spark, two_day_tables(spark, str(tmp_path / "in"))).open_orders
    source, ckpt, out = (str(tmp_path / x) for x in ("source", "ckpt", "out"))
    first, second = orders.where(F.col("snapshot_date") == F.lit(fx.AS_OF)), orders.where(
        F.col("snapshot_date") != F.lit(fx.AS_OF))
    first.write.parquet(f"{source}/1")
    stream = order_stream.running_demand(order_stream.order_stream(spark, f"{source}/*", orders.schema))
    order_stream.start_update_log(stream, ckpt, out).awaitTermination()
    second.write.parquet(f"{source}/2")
    stream = order_stream.running_demand(order_stream.order_stream(spark, f"{source}/*", orders.schema))
    order_stream.start_update_log(stream, ckpt, out).awaitTermination()
    got = order_stream.read_update_log(spark, out, ["snapshot_date", "mat_number"])
    cols = ["snapshot_date", "mat_number", "orders_quantity", "n_rows"]
    assert_same_rows([r.asDict() for r in got.collect()],
                     [r.asDict() for r in order_stream.running_demand(orders).collect()], cols)


def test_localised_headers_are_conformed(spark, tmp_path):
    from stocknet.sources.headers import EXPORT_HEADERS, conform_schema

    # Made-up export with localised headers, one of them containing dots.
    text = ("WADAT;Materiał;Nazwa;Dokument sprzedaży;Pozycja;Kontroler MRP;Ilość zlecenia;Odbiorca materiałów\n"
            "05.01.2024;0100001;ZX alpha;0000000001;000010;KA7;1.200,5;0700000001\n")
    folder = tmp_path / "export"
    folder.mkdir()
    (folder / "orders.csv").write_text(text, encoding="utf-8")
    rows, rejects = read_order_export(spark, str(folder), header_names=EXPORT_HEADERS["open_orders"])
    (row,) = rows.collect()
    assert (row["mat_number"], row["dispatch_date_original"], row["receiver"]) == ("0100001", "05.01.2024",
                                                                                    "0700000001")
    assert rejects.count() == 0
    kanban = spark.createDataFrame([(1, " 0100001", "2", "x10", "name")],
                                   ["src_row", "NrMat.", "L.poj.aktiv", "Zawart pojemn", "Krótki tekst mater.:"])
    (k,) = conform_schema(kanban, "kanban", keep=["src_row"]).collect()
    assert (k["src_row"], k["mat_number"], k["num_of_containers"], k["container_capacity"]) == \
        (1, " 0100001", 2.0, None)


def test_line_left_without_positions_loses_its_old_ones(spark, tmp_path):
    pos = str(tmp_path / "positions")
    day2 = date(2024, 1, 9)
    # Line L has demand on the first day only.
    root = fx.write_tables(spark, str(tmp_path / "in"),
                           open_orders=[fx.order(1, "100001", "10", "05.01.2024")],
                           order_items=[fx.item(1, "8100")])
    t = PlanningTables(spark, root)
    daily_run.run_departments(t, fx.AS_OF, pos, str(tmp_path / "history"))
    assert len(sinks.read_positions(spark, pos).collect()) == 1
    daily_run.run_departments(t, day2, pos, str(tmp_path / "history"))
    assert sinks.read_positions(spark, pos).collect() == []


def test_exports_with_other_column_orders_are_bound_by_name(spark, tmp_path):
    for name, columns in (("a", ORDER_EXPORT_COLUMNS), ("b", ORDER_EXPORT_COLUMNS[::-1])):
        lines = [";".join(columns), *(";".join(f"{c}-{name}{k}" for c in columns) for k in (1, 2)), "too;short"]
        (tmp_path / f"{name}.csv").write_text("\n".join(lines), encoding="utf-8")
    rows, rejects = read_order_export(spark, str(tmp_path))
    assert (rows.count(), rejects.count()) == (4, 2)
    for r in rows.collect():
        name = r["src_file"][-5]
        assert all(r[c] == f"{c}-{name}{r['src_row']}" for c in ORDER_EXPORT_COLUMNS)
    assert {r["src_row"] for r in rejects.collect()} == {3}


def test_a_late_snapshot_is_put_in_at_its_date(spark, data_dir, tmp_path):
    orders = spark.read.parquet(str(data_dir / "sf0.001" / "open_orders.parquet")).where("snapshot_date <= '2026-03-05'")
    late = F.col("snapshot_date") == "2026-03-03"
    in_order = order_book.merge_order_book(spark, orders, str(tmp_path / "a")).collect()
    order_book.merge_order_book(spark, orders.where(~late), str(tmp_path / "b"))
    with pytest.raises(ValueError, match="supplied again"):
        order_book.merge_order_book(spark, orders.where(late), str(tmp_path / "b"))
    assert sorted(order_book.merge_order_book(spark, orders, str(tmp_path / "b")).collect(), key=str) == sorted(in_order, key=str)


def test_history_keeps_its_columns_when_horizons_change(spark, tmp_path):
    path = str(tmp_path / "history")
    row = lambda day, horizons: spark.createDataFrame(
        [(date(2024, 1, day), "0450", "L", *range(len(horizons) + 2))], sinks.history_schema(horizons))
    sinks.append_kpi_history(row(8, (3, 5)), path, (3, 5))
    sinks.append_kpi_history(row(9, (5, 7)), path, (5, 7))
    got = {r["run_date"].day: r.asDict() for r in spark.read.parquet(path).collect()}
    assert "orders_level_gr_c_7" not in got[9] and got[9]["orders_level_gr_c_3"] is None
    assert (got[8]["orders_level_gr_c_3"], got[9]["orders_level_gr_c_5"]) == (2, 2)


def test_backfill_nets_its_dates_once(spark, tmp_path, monkeypatch):
    """The positions that are kept and those that the KPIs sum both come from stored ones."""
    t = PlanningTables(spark, two_day_tables(spark, str(tmp_path / "in")))
    given = []
    for name in ("write_positions", "run_kpis"):
        plain = getattr(daily_run, name)
        monkeypatch.setattr(daily_run, name, lambda df, *rest, plain=plain: given.append(df) or plain(df, *rest))
    daily_run.backfill_kpi_history(t, *[str(tmp_path / x) for x in ("history", "positions", "log")])
    assert len(given) == 2 and all(len(df.inputFiles()) > 0 and "Join" not in df._jdf.queryExecution().optimizedPlan().toString() for df in given)
