"""Builds small planning table sets for tests, written as Parquet in a folder.

All rows here are made up for the tests. One department ``d1`` with one line
``L`` (controller ``KA7`` at site ``8100``, prefix ``ZX``, finished-goods
locations ``0701``, ``0702`` and ``FG7``) unless a test passes its own rules.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import SparkSession
from pyspark.sql.types import (ArrayType, BooleanType, DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

S, D, L, DT, TS, I, B = StringType(), DoubleType(), LongType(), DateType(), TimestampType(), IntegerType(), BooleanType()

SCHEMAS = {
    "open_orders": [("src_row", L), ("snapshot_date", DT), ("exported_at", TS), ("receiver", S), ("mat_number", S),
                    ("mat_description", S), ("customer_order_number", S), ("customer_order_position", S),
                    ("mrp_controller", S), ("orders_quantity", S), ("dispatch_date_original", S)],
    "order_items": [("src_row", L), ("customer_order_number", S), ("customer_order_position", S),
                    ("delivery_plant", S), ("special_stock_indicator", S)],
    "requirements": [("src_row", L), ("customer_order_number", S), ("customer_order_position", S),
                     ("special_stock_indicator", S)],
    "safety_stock": [("src_row", L), ("department", S), ("mat_number", S), ("plant", S), ("mat_description", S),
                     ("mrp_controller", S), ("stock_quantity", D), ("safety_stock", D)],
    "kanban": [("src_row", L), ("mat_number", S), ("num_of_containers", D), ("container_capacity", D),
               ("mat_name", S)],
    "transit": [("src_row", L), ("snapshot_date", DT), ("department", S), ("mat_number", S), ("plant", S),
                ("supplying_plant", S), ("transit_quantity", D), ("special_stock_indicator", S),
                ("purchase_order_number", S), ("purchase_order_position", S)],
    "po_links": [("purchase_order_number", S), ("purchase_order_position", S), ("customer_order_number", S),
                 ("customer_order_position", S)],
    "stock": [("src_row", L), ("snapshot_date", DT), ("mat_number", S), ("stock_quantity", D),
              ("customer_order_number", S), ("customer_order_position", S), ("delivery_plant", S),
              ("storage_location", S)],
    "raw_records": [("src_row", L), ("source_table", S), ("record", S)],
    "site_map": [("mrp_controller", S), ("production_site", S)],
    "route_legs": [("origin", S), ("destination", S), ("ship_day", I), ("arrival_day", I)],
    "line_rules": [("line", S), ("department", S), ("controllers", ArrayType(S)), ("prefixes", ArrayType(S)),
                   ("storage_locations", ArrayType(S)), ("include_kanban", B), ("kanban_plant", S)],
}

AS_OF = date(2024, 1, 8)
DEFAULT_SITE, OTHER_PLANT = "8100", "8230"
EXPORTED = datetime(2024, 1, 8, 6, 0, 0)
# Weekly legs (ship weekday, arrival weekday; Monday = 0) used by the test routes.
LEGS = [("8100", "8230", 0, 0), ("8100", "8230", 4, 2), ("8100", "0450", 1, 0), ("8100", "0450", 4, 1)]
DEFAULT_RULES = [("L", "d1", ["KA7"], ["ZX"], ["0701", "0702", "FG7"], False, None)]


def order_key(n: int) -> tuple[str, str]:
    return f"{n:010d}", "000010"


def order(n, mat, qty, due, descr="ZX alpha", ctrl="KA7", snapshot=AS_OF):
    number, position = order_key(n)
    return (n, snapshot, EXPORTED, "0700000001", mat, descr, number, position, ctrl, qty, due)


def item(n, plant, indicator=""):
    number, position = order_key(n)
    return (n, number, position, plant, indicator)


def safety(src, mat, plant, value, descr="ZX alpha", ctrl="KA7", dept="d1"):
    return (src, dept, mat, plant, descr, ctrl, None, value)


def transit(src, po, mat, plant, qty, indicator="", dept="d1", snapshot=AS_OF):
    return (src, snapshot, dept, mat, plant, "8100", qty, indicator, f"45{po:08d}", "00010")


def link(po, n):
    number, position = order_key(n)
    return (f"45{po:08d}", "00010", number, position)


def stock(src, mat, plant, loc, qty, order_number=None, position=None, snapshot=AS_OF):
    return (src, snapshot, mat, qty, order_number, position, plant, loc)


def write_tables(spark: SparkSession, folder: str, *, open_orders=(), order_items=(), safety_stock=(),
                 kanban=(), transit=(), po_links=(), stock=(), requirements=(), raw_records=(),
                 site_map=(("KA7", "8100"),), route_legs=tuple(LEGS), line_rules=tuple(DEFAULT_RULES)) -> str:
    rows = dict(open_orders=open_orders, order_items=order_items, safety_stock=safety_stock, kanban=kanban,
                transit=transit, po_links=po_links, stock=stock, requirements=requirements,
                raw_records=raw_records, site_map=site_map, route_legs=route_legs, line_rules=line_rules)
    for name, fields in SCHEMAS.items():
        schema = StructType([StructField(n, t) for n, t in fields])
        spark.createDataFrame(list(rows[name]), schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
