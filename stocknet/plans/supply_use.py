"""What planners do with supply: serve orders, move spare stock, clear old stock, chase late goods."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocknet.functions.parsing import QUANTITY_TYPE, to_quantity
from stocknet.functions.rules import GENERAL_CLASS, zero_if_null
from stocknet.operators.cleaning import ORDER_ITEM_KEY, dedupe_keep_first, first_safety_stock
from stocknet.operators.schedule import days_until_arrival
from stocknet.operators.supply import normalise_stock_keys, sum_general_stock
from stocknet.plans.daily_run import POSITION_PLACE, orders_in_place, positions_in_place
from stocknet.session import fresh_folder


def peg_supply_to_orders(line_orders: DataFrame, positions: DataFrame) -> DataFrame:
    """What each order row stays short of when its position's supply serves the earliest dispatch first.

    Undated rows come last. The rows are written in that order, in ranges of
    like size. Running sums go over the ranges of a position first and then
    within each, so no task gets all rows of a position, not even of one day.
    """
    turn = ["_due", *ORDER_ITEM_KEY, "src_row"]
    rows = orders_in_place(line_orders).withColumns({
        "_quantity": zero_if_null(F.col("orders_quantity")), "_due": F.coalesce("dispatch_date", F.lit(date.max))})
    folder = fresh_folder(rows.sparkSession, "orders-in-turn")
    (rows.repartitionByRange(*POSITION_PLACE, *turn).withColumn("_range", F.spark_partition_id())
     .write.parquet(folder))
    ranged = rows.sparkSession.read.parquet(folder)
    earlier = Window.partitionBy(*POSITION_PLACE).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (ranged.groupBy(*POSITION_PLACE, "_range").agg(F.sum("_quantity").alias("_sum"))
              .select(*POSITION_PLACE, "_range", F.sum("_sum").over(earlier).alias("_earlier")))
    supply = positions_in_place(positions).select(
        *POSITION_PLACE, (F.col("stock_quantity") + F.col("transit_quantity")).alias("_supply"))
    order = Window.partitionBy(*POSITION_PLACE, "_range").orderBy(*turn)
    served = (ranged.join(ranges.join(supply, POSITION_PLACE), [*POSITION_PLACE, "_range"])
              .withColumn("_running", zero_if_null(F.col("_earlier"))
                          + F.sum("_quantity").over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("_first", F.col("_earlier").isNull() & (F.row_number().over(order) == 1)))
    short = F.greatest(F.lit(0), F.col("_running") - F.col("_supply"))
    before = F.when(F.col("_first"), F.lit(0)).otherwise(
        F.greatest(F.lit(0), F.col("_running") - F.col("_quantity") - F.col("_supply")))
    return served.select("line", "src_row", "mat_number", "delivery_plant", *ORDER_ITEM_KEY, "dispatch_date",
                         "orders_quantity", (short - before).cast(QUANTITY_TYPE).alias("short_quantity"))


def propose_stock_transfers(prepared: DataFrame, safety_stock: DataFrame, stock_snapshot: DataFrame, transit: DataFrame,
                            line_rules: DataFrame, route_legs: DataFrame, as_of: date) -> DataFrame:
    """Free stock that one plant can spare for another's shortage of the same material, where a route joins them.

    Demand and safety stock are covered before anything is spare. Rows are
    options, not an allocation: one plant's spare stock may appear in several.
    """
    amounts = ("demand", "stock", "transit", "safety")

    def part(rows: DataFrame, plant: str, quantity: str, name: str) -> DataFrame:
        return rows.select("mat_number", F.col(plant).alias("plant"), *[
            (to_quantity(quantity) if x == name else F.lit(None).cast(QUANTITY_TYPE)).alias(x) for x in amounts])

    locations = line_rules.select(F.explode("storage_locations").alias("storage_location")).distinct()
    free_stock = (normalise_stock_keys(stock_snapshot).where(F.col("customer_order_number").isNull())
                  .join(locations, "storage_location", "left_semi"))
    both = (part(prepared.where(F.col("special_stock_indicator") == GENERAL_CLASS), "delivery_plant", "orders_quantity", "demand")
            .unionByName(part(free_stock, "delivery_plant", "stock_quantity", "stock"))
            .unionByName(part(transit.where("customer_order_number IS NULL"), "plant", "transit_quantity", "transit"))
            .unionByName(part(first_safety_stock(safety_stock), "plant", "safety_stock", "safety")))
    total = both.groupBy("mat_number", "plant").agg(
        *[zero_if_null(F.sum(x)).alias(x) for x in amounts[:3]],
        F.greatest(F.lit(0), zero_if_null(F.max("safety"))).alias("safety"))
    spare = total.select("mat_number", F.col("plant").alias("from_plant"), (F.col("stock") - F.col("demand") - F.col("safety"))
                         .cast(QUANTITY_TYPE).alias("spare_quantity")).where("spare_quantity > 0")
    short = total.select("mat_number", F.col("plant").alias("to_plant"), (F.col("demand") - F.col("stock") - F.col("transit"))
                         .cast(QUANTITY_TYPE).alias("short_quantity")).where("short_quantity > 0")
    ready = as_of + timedelta(days=1)
    routes = days_until_arrival(route_legs).where(F.col("weekday") == ready.weekday()).select(
        F.col("origin").alias("from_plant"), F.col("destination").alias("to_plant"),
        F.date_add(F.lit(ready), F.col("days_ahead")).alias("arrival_date"))
    return (spare.join(routes, "from_plant").join(short, ["mat_number", "to_plant"])
            .select("mat_number", "from_plant", "to_plant", "spare_quantity", "short_quantity",
                    F.least("spare_quantity", "short_quantity").alias("transfer_quantity"), "arrival_date"))


def stock_ageing(stock: DataFrame, open_orders: DataFrame, order_items: DataFrame, receipts: DataFrame) -> DataFrame:
    """Free stock that lay at a plant in every snapshot without any demand, with the days since its last receipt."""
    place = ["mat_number", "delivery_plant"]
    n_dates, latest = stock.agg(F.count_distinct("snapshot_date"), F.max("snapshot_date")).first()
    latest = F.lit(latest).cast("date")
    lying = (sum_general_stock(stock).where("stock_quantity > 0").groupBy(*place)
             .agg(F.count("*").alias("_dates"), F.max_by("stock_quantity", "snapshot_date").alias("stock_quantity"))
             .where(F.col("_dates") == n_dates))
    wanted = (open_orders.select("mat_number", *ORDER_ITEM_KEY).distinct()
              .join(dedupe_keep_first(order_items), ORDER_ITEM_KEY).select(*place).distinct())
    received = (receipts.where((F.col("receipt_quantity") > 0) & (F.col("posted_on") <= latest))
                .groupBy(*place).agg(F.max("posted_on").alias("last_receipt")))
    return (lying.join(wanted, place, "left_anti").join(received, place, "left")
            .select(*place, "stock_quantity", "last_receipt", F.datediff(latest, "last_receipt").alias("age_days")))


def overdue_transit(transit: DataFrame, route_legs: DataFrame, as_of: date) -> DataFrame:
    """Goods still in transit after the timetable's arrival, counted from the first snapshot that shows them."""
    item = ["department", "purchase_order_number", "purchase_order_position"]
    seen = (transit.where(F.col("snapshot_date") <= F.lit(as_of)).groupBy(*item)
            .agg(F.min("snapshot_date").alias("first_seen")).withColumn("weekday", F.weekday("first_seen")))
    trips = days_until_arrival(route_legs).withColumnsRenamed({"origin": "supplying_plant", "destination": "plant"})
    moving = transit.where((F.col("snapshot_date") == F.lit(as_of)) & (F.col("transit_quantity") > 0)
                           & (F.col("supplying_plant") != F.col("plant")))
    return (moving.join(seen, item).join(trips, ["supplying_plant", "plant", "weekday"])
            .withColumn("expected_arrival", F.date_add("first_seen", F.col("days_ahead")))
            .where(F.col("expected_arrival") < F.lit(as_of))
            .select("src_row", *item, "mat_number", "supplying_plant", "plant", "transit_quantity", "first_seen",
                    "expected_arrival", F.datediff(F.lit(as_of), "expected_arrival").alias("days_overdue")))
