"""Netting demand against supply per production line, and the line KPIs.

All lines are netted in one plan. Demand is reduced to one row per (line,
order item) and supply to one row per join key before any join, so every join
below is one-to-one on reduced tables and a hot material or order never
multiplies rows. Lines are netted independently: a material in two lines gets
the same supply in both.

Positions:

* a *general* position per (line, material, plant) with general demand or a
  safety row; it takes that demand, the safety stock, the free stock, the
  bound transit of its own general order items, and the free transit only if
  it has a safety row;
* a *special* position per special order item; it takes only the stock bound
  to that item (at any plant) and the transit bound to it at its plant.

Shortages are clamped at 0 per position, so a surplus never offsets another
position; KPIs sum them per line and truncate once, after the sum.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocknet.functions.parsing import QUANTITY_TYPE
from stocknet.functions.rules import (GENERAL_CLASS, GENERAL_STOCK_POSITION, GROUPED_ORDERS,
                                      shortage, zero_if_null)
from stocknet.operators.demand import ITEM_KEY, horizon_demand

DEFAULT_HORIZONS = (3, 5, 10)
POSITION_KEY = ["line", "mat_number", "delivery_plant", "customer_order_number", "customer_order_position"]
ORDER_ITEM = ["customer_order_number", "customer_order_position"]


def position_columns(horizons=DEFAULT_HORIZONS) -> list[str]:
    return (["department", *POSITION_KEY, "orders_quantity"]
            + [f"orders_quantity_{h}_days" for h in horizons]
            + ["safety_stock", "transit_quantity", "stock_quantity", "to_be_produced_all", "to_be_produced_gr_c"]
            + [f"to_be_produced_gr_c_{h}_days" for h in horizons])


def kpi_columns(horizons=DEFAULT_HORIZONS) -> list[str]:
    return ["orders_level_all", "orders_level_gr_c"] + [f"orders_level_gr_c_{h}" for h in horizons]


def line_items(line_orders: DataFrame, line_rules: DataFrame, as_of: date | Column, horizons=DEFAULT_HORIZONS,
               by: tuple[str, ...] = ()) -> DataFrame:
    """Demand of each line's order items; ``_special`` items have positions of their own."""
    tagged = line_orders if "department" in line_orders.columns else line_orders.join(
        line_rules.select("line", "department"), "line", "inner")
    return horizon_demand(tagged.withColumn("_special", F.col("special_stock_indicator") != GENERAL_CLASS),
                          as_of, horizons, keys=(*by, "department", "line", "_special"))


def _with_bound_transit(items: DataFrame, transit: DataFrame, by: tuple[str, ...]) -> DataFrame:
    bound_transit = transit.where(F.col("customer_order_number").isNotNull()).select(*by, "department", "mat_number", F.col("plant").alias("delivery_plant"), *ORDER_ITEM,
                                                F.col("transit_quantity").alias("_item_transit"))
    return items.join(bound_transit, [*by, "department", *ITEM_KEY], "left")


def _with_bound_stock(items: DataFrame, stock: DataFrame, by: tuple[str, ...]) -> DataFrame:
    bound_stock = stock.where(F.col("customer_order_number").isNotNull()).select(
        *by, "department", "mat_number", *ORDER_ITEM, F.col("stock_quantity").alias("_item_stock"))
    return items.join(bound_stock, [*by, "department", "mat_number", *ORDER_ITEM], "left")


def supplied_items(items: DataFrame, transit: DataFrame, stock: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Demand of order items with the transit and stock bound to them."""
    return _with_bound_stock(_with_bound_transit(items, transit, by), stock, by)


def net_positions(line_orders: DataFrame, safety: DataFrame, transit: DataFrame, stock: DataFrame,
                  line_rules: DataFrame, as_of: date | Column, horizons=DEFAULT_HORIZONS, by: tuple[str, ...] = ()) -> DataFrame:
    """The netted detail table of every line.

    ``line_orders`` are prepared orders tagged with their lines, ``safety`` is
    per (line, material, plant), ``transit`` and ``stock`` are the prepared,
    per-department supply tables (bound rows carry an order key, free rows
    NULL order columns). Several runs are netted at once if the columns ``by``
    tell them apart in all four tables, and ``as_of`` is their run date.
    """
    return net_items(line_items(line_orders, line_rules, as_of, horizons, by), safety, transit, stock, line_rules, horizons, by)


def net_items(items: DataFrame, safety: DataFrame, transit: DataFrame, stock: DataFrame, line_rules: DataFrame,
              horizons=DEFAULT_HORIZONS, by: tuple[str, ...] = ()) -> DataFrame:
    """The netted detail table from :func:`line_items`; everything else as in :func:`net_positions`."""
    demand_cols = ["orders_quantity"] + [f"orders_quantity_{h}_days" for h in horizons]
    lines = line_rules.select("line", "department")
    items = _with_bound_transit(items, transit, by)
    free_transit = (transit.where(F.col("customer_order_number").isNull())
                    .select(*by, "department", "mat_number", F.col("plant").alias("delivery_plant"),
                            F.col("transit_quantity").alias("_free_transit")))
    free_stock = (stock.where(F.col("customer_order_number").isNull())
                  .select(*by, "department", "mat_number", "delivery_plant",
                          F.col("stock_quantity").alias("_free_stock")))

    # General pools: demand and own bound transit summed per (line, material, plant).
    pools = (items.where(~F.col("_special"))
             .groupBy(*by, "department", "line", "mat_number", "delivery_plant")
             .agg(*[F.sum(c).alias(c) for c in demand_cols],
                  F.sum(zero_if_null(F.col("_item_transit"))).alias("_own_transit"),
                  F.count(F.lit(1)).alias("_n_items")))
    safety_rows = (safety.select(*by, "line", "mat_number", F.col("plant").alias("delivery_plant"),
                                 F.col("safety_stock").alias("_safety"))
                   .withColumn("_has_safety", F.lit(True))
                   .join(lines, "line", "inner"))
    general = (pools.join(safety_rows, [*by, "department", "line", "mat_number", "delivery_plant"], "full")
               .join(free_stock, [*by, "department", "mat_number", "delivery_plant"], "left")
               .join(free_transit, [*by, "department", "mat_number", "delivery_plant"], "left")
               .select(*by, "department", "line", "mat_number", "delivery_plant",
                       F.when(F.col("_n_items") > 0, F.lit(GROUPED_ORDERS))
                        .otherwise(F.lit(GENERAL_STOCK_POSITION)).alias("customer_order_number"),
                       F.lit(None).cast("string").alias("customer_order_position"),
                       *[zero_if_null(F.col(c)).alias(c) for c in demand_cols],
                       zero_if_null(F.col("_safety")).alias("safety_stock"),
                       (zero_if_null(F.col("_own_transit"))
                        + F.when(F.col("_has_safety"), zero_if_null(F.col("_free_transit")))
                           .otherwise(F.lit(0))).alias("transit_quantity"),
                       zero_if_null(F.col("_free_stock")).alias("stock_quantity")))

    # Only special items take the stock bound to them, so only they are joined with it.
    special = (_with_bound_stock(items.where(F.col("_special")), stock, by)
               .select(*by, "department", "line", *ITEM_KEY,
                       *[zero_if_null(F.col(c)).alias(c) for c in demand_cols],
                       F.lit(0).cast(QUANTITY_TYPE).alias("safety_stock"),
                       zero_if_null(F.col("_item_transit")).alias("transit_quantity"),
                       zero_if_null(F.col("_item_stock")).alias("stock_quantity")))

    positions = general.unionByName(special)
    supply = (F.col("stock_quantity"), F.col("transit_quantity"))
    out = positions.select(
        *by, "department", *POSITION_KEY,
        *[F.col(c).cast(QUANTITY_TYPE).alias(c) for c in demand_cols],
        *[F.col(c).cast(QUANTITY_TYPE).alias(c) for c in ("safety_stock", "transit_quantity", "stock_quantity")],
        shortage(F.col("orders_quantity"), *supply, plus=F.col("safety_stock")).alias("to_be_produced_all"),
        shortage(F.col("orders_quantity"), *supply).alias("to_be_produced_gr_c"),
        *[shortage(F.col(f"orders_quantity_{h}_days"), *supply).alias(f"to_be_produced_gr_c_{h}_days")
          for h in horizons])
    return out.select(*by, *position_columns(horizons))


def line_kpis(positions: DataFrame, line_rules: DataFrame, as_of: date, horizons=DEFAULT_HORIZONS) -> DataFrame:
    """KPIs per line: each shortage column summed, then truncated toward zero once.

    Every line of ``line_rules`` gets a row; a line without positions reports zeros.
    """
    runs = line_rules.select(F.lit(as_of).alias("run_date"), "department", "line")
    return run_kpis(positions.withColumn("run_date", F.lit(as_of)), runs, horizons)


def run_kpis(positions: DataFrame, runs: DataFrame, horizons=DEFAULT_HORIZONS) -> DataFrame:
    """KPIs of every (run_date, department, line) in ``runs``, from positions with their run_date."""
    sources = {"orders_level_all": "to_be_produced_all", "orders_level_gr_c": "to_be_produced_gr_c"}
    sources.update({f"orders_level_gr_c_{h}": f"to_be_produced_gr_c_{h}_days" for h in horizons})
    totals = positions.groupBy("run_date", "line").agg(*[F.sum(src).alias(k) for k, src in sources.items()])
    return (totals.join(runs, ["run_date", "line"], "right")
            .select("run_date", "department", "line",
                    *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k) for k in sources]))
