"""Column expressions on edge-case values, checked against plain Python where a rule can be enumerated."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stocknet.functions.calendar import nth_working_day_after
from stocknet.functions.parsing import pad_key, parse_dayfirst_date, parse_locale_quantity, utc_date
from stocknet.functions.rules import starts_with_any
from stocknet.operators.schedule import route_offsets
from stocknet.sources.records import decode_records


def one_column(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_locale_quantities(spark):
    values = ["1.200,500", "1.5", "-5,5", "  7 ", "12.5.3", "5-", "abc", "nan", "1_0", "--", "", None, "1,2345"]
    want = [Decimal("1200.500"), Decimal("15.000"), Decimal("-5.500"), Decimal("7.000"), Decimal("1253.000"),
            None, None, None, None, None, None, None, None]
    assert one_column(spark, values, parse_locale_quantity) == want


def test_dayfirst_dates(spark):
    values = ["05.01.2024", "5.1.2024", " 5.1.2024 ", "31.02.2024", "00.00.0000", "", None, "TBD", "2024-01-05"]
    want = [date(2024, 1, 5)] * 3 + [None] * 6
    assert one_column(spark, values, parse_dayfirst_date) == want


def test_key_padding_never_truncates(spark):
    assert one_column(spark, ["10", "1234567", None, "", "  "], lambda c: pad_key(c, 6)) == \
        ["000010", "1234567", None, None, None]


def working_day_by_counting(d: date, n: int) -> date:
    if n <= 0:
        return d + timedelta(days=1)
    while n:
        d += timedelta(days=1)
        if d.weekday() < 5:
            n -= 1
    return d


def test_working_days_match_counting(spark):
    days = [date(2024, 1, 1) + timedelta(days=i) for i in range(21)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    for n in (0, 1, 3, 5, 10, 15):
        got = [r[0] for r in df.select(nth_working_day_after(F.col("d"), n)).collect()]
        assert got == [working_day_by_counting(d, n) for d in days], n


def test_route_offsets_match_enumerated_departures(spark):
    legs = [("A", "B", 1, 5), ("A", "B", 6, 6), ("A", "C", 3, 1), ("A", "C", 5, 0), ("A", "C", 3, 1)]
    df = spark.createDataFrame(legs, "origin string, destination string, ship_day int, arrival_day int")
    got = {(r["destination"], r["weekday"]): r["days_back"] for r in route_offsets(df).collect()}
    for dest in ("B", "C"):
        for wd in range(7):
            customer = date(2024, 1, 1) + timedelta(days=wd)
            best = None
            for back in range(1, 15):
                dep = customer - timedelta(days=back)
                for o, d, s, a in legs:
                    t = (a - s) % 7 or 7
                    if d == dest and dep.weekday() == s and dep + timedelta(days=t) <= customer:
                        best = back if best is None else min(best, back)
            assert got[(dest, wd)] == best, (dest, wd)


def test_prefixes_are_literal_and_case_sensitive(spark):
    df = spark.createDataFrame([("EFL_ZX x",), ("EFL ZX x",), ("efl_r4 x",), (None,)], "d string")
    got = [r[0] for r in df.select(starts_with_any(F.col("d"), F.array(F.lit("EFL_ZX"), F.lit("ZZ")))).collect()]
    assert got == [True, False, False, False]


def test_decode_records_pads_and_drops(spark):
    rows = [(1, "t", "a§ b"), (2, "t", "a§b§c§d§e"), (3, "t", " 1 §\t2\t§   §E")]
    df = spark.createDataFrame(rows, "src_row long, source_table string, record string")
    out = {r["src_row"]: tuple(r)[2:] for r in decode_records(df).collect()}
    assert out == {1: ("a", "b", "", ""), 2: ("a", "b", "c", "d"), 3: ("1", "2", "", "E")}


@pytest.mark.parametrize("tz", ["UTC", "America/Los_Angeles"])
def test_utc_date_ignores_session_zone(spark, tz):
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        df = spark.sql("SELECT TIMESTAMP '2026-03-03 02:30:00 UTC' AS t")
        assert df.select(utc_date("t")).first()[0] == date(2026, 3, 3)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_table_slice_pages_in_load_order(spark):
    from stocknet.sources.tables import scan_table_slice

    rows = [(i, f"o{i}", "4100" if i % 3 else "5200") for i in range(40, 0, -1)]
    df = spark.createDataFrame(rows, "src_row long, customer_order_number string, delivery_plant string")
    wanted = sorted(i for i, _, p in rows if p == "4100")
    for skip, limit in ((0, 0), (5, 0), (0, 7), (5, 7), (100, 3)):
        got = [r["src_row"] for r in scan_table_slice(df, ["customer_order_number"], F.col("delivery_plant") == "4100",
                                                         skip=skip, limit=limit).collect()]
        expected = wanted[skip:skip + limit] if limit else wanted[skip:]
        assert sorted(got) == expected, (skip, limit)
