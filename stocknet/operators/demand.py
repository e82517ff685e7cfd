"""Open customer demand: enrichment, typing, back-scheduling and horizon sums.

The open-order book is the largest input and carries hot keys (one material
holds about a tenth of the rows). Every step here is either a map-side
expression, a broadcast join against a size-checked rule table, or a hash
aggregation with partial aggregation, so no hot key is ever gathered whole.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocknet.functions.calendar import horizon_cutoffs
from stocknet.functions.parsing import QUANTITY_TYPE, blank_to_null, parse_dayfirst_date, parse_locale_quantity
from stocknet.functions.rules import GENERAL_CLASS, stock_class, sum_quantity, zero_if_null
from stocknet.operators.cleaning import ORDER_ITEM_KEY, dedupe_keep_first, keep_first
from stocknet.operators.schedule import (UnroutableOrdersError, backschedule_dispatch,
                                         route_offsets, unroutable_orders)

ORDER_TEXT_COLUMNS = ["receiver", "mat_number", "mat_description", "customer_order_number",
                      "customer_order_position", "mrp_controller", "orders_quantity",
                      "dispatch_date_original"]
PREPARED_COLUMNS = ["src_row", "receiver", "mat_number", "mat_description", "customer_order_number",
                    "customer_order_position", "mrp_controller", "production_site", "delivery_plant",
                    "special_stock_indicator", "orders_quantity", "dispatch_date"]
ITEM_KEY = ["mat_number", "delivery_plant", "customer_order_number", "customer_order_position"]


def enrich_orders(orders: DataFrame, order_items: DataFrame, dealt: bool = False) -> DataFrame:
    """Add delivery plant and indicator from the first loaded copy of each order item.

    A left join: rows without an item keep NULLs. The item table is first
    reduced to the order numbers present. The orders are hash-partitioned by
    order item here, once: this join, the per-item demand sums and the joins
    to order-bound supply downstream all reuse that partitioning, whether the
    item table ends up shuffled or broadcast. Orders that are ``dealt`` have that
    partitioning already; they are read once, so all items are joined with them.
    """
    if not dealt:
        order_items = order_items.join(orders.select("customer_order_number").distinct(), "customer_order_number", "left_semi")
        orders = orders.repartition(*ORDER_ITEM_KEY)
    return orders.join(dedupe_keep_first(order_items).drop("src_row"), ORDER_ITEM_KEY, "left")


def enrich_order_history(orders: DataFrame, items: DataFrame, requirements: DataFrame, buckets: int) -> DataFrame:
    """Orders of any number of exports with delivery plant, indicator and requirement class of their item.

    ``items`` and ``requirements`` hold one row per order item and are stored by
    it in ``buckets`` buckets: the orders are dealt alike, once, and neither
    lookup is shuffled. Rows without an item keep NULLs.
    """
    classes = requirements.select(*ORDER_ITEM_KEY, F.col("special_stock_indicator").alias("requirement_class"))
    return (orders.select("snapshot_date", "src_row", *ORDER_ITEM_KEY).repartition(buckets, *ORDER_ITEM_KEY)
            .join(items.drop("src_row"), ORDER_ITEM_KEY, "left").join(classes, ORDER_ITEM_KEY, "left")
            .select("snapshot_date", "src_row", *ORDER_ITEM_KEY, "delivery_plant", "special_stock_indicator", "requirement_class"))


def with_production_site(orders: DataFrame, site_map: DataFrame) -> DataFrame:
    """Production site by exact controller; unknown controllers get NULL."""
    sites = site_map.select("mrp_controller", "production_site")
    return orders.join(sites, "mrp_controller", "left")


def resolved_orders(orders: DataFrame, order_items: DataFrame, site_map: DataFrame, dealt: bool = False) -> DataFrame:
    """Typed orders with site, plant and class, before dispatch dates.

    Rows without site, plant or material are dropped; quantities and dates
    that do not parse stay as NULL (a NULL quantity counts as 0 later).
    ``dealt`` as in :func:`enrich_orders`.
    """
    enriched = with_production_site(enrich_orders(orders, order_items, dealt), site_map)
    return (enriched
            .where(F.col("production_site").isNotNull()
                   & blank_to_null(F.col("delivery_plant")).isNotNull()
                   & blank_to_null(F.col("mat_number")).isNotNull())
            .withColumn("special_stock_indicator", stock_class(F.col("special_stock_indicator")))
            .withColumn("orders_quantity", parse_locale_quantity("orders_quantity"))
            .withColumn("customer_date", parse_dayfirst_date("dispatch_date_original")))


def prepare_orders(orders: DataFrame, order_items: DataFrame, site_map: DataFrame,
                   route_legs: DataFrame, validate: bool = False) -> DataFrame:
    """Open orders cleaned and typed, with production site, delivery plant, class
    and back-scheduled dispatch date.

    A kept row that cannot be back-scheduled fails the query that reads it.
    With ``validate`` all rows are checked first, as a job of its own, and an
    :class:`UnroutableOrdersError` shows some of those rows.
    """
    return schedule_resolved(resolved_orders(orders, order_items, site_map), route_legs, validate)


def schedule_resolved(resolved: DataFrame, route_legs: DataFrame, validate: bool = False, by: tuple[str, ...] = (),
                      flag: str | None = None) -> DataFrame:
    """Back-schedule already resolved orders (see :func:`resolved_orders`), checking routes first.

    The columns ``by`` are kept beside those of prepared orders. With ``flag``,
    a column of that name marks rows that cannot be back-scheduled, and the
    query that reads them does not fail.
    """
    if validate:
        bad = unroutable_orders(resolved, route_legs)
        if not bad.isEmpty():
            sample = [r.asDict() for r in bad.select("src_row", "production_site", "delivery_plant",
                                                    "reason").limit(5).collect()]
            raise UnroutableOrdersError(f"orders cannot be back-scheduled, e.g. {sample}")
    dated = backschedule_dispatch(resolved, route_offsets(route_legs), origin="production_site",
                                  destination="delivery_plant", customer_date="customer_date")
    stuck = ~F.col("production_site").eqNullSafe(F.col("delivery_plant")) & F.col("dispatch_date").isNull()
    if flag is not None:
        return dated.select(*by, *PREPARED_COLUMNS, stuck.alias(flag))
    # A filter, since an unused column would take the check with it.
    failed = F.raise_error(F.concat(F.lit("order cannot be back-scheduled: src_row "), F.col("src_row").cast("string")))
    return dated.where(F.when(stuck, failed.cast("boolean")).otherwise(F.lit(True))).select(*by, *PREPARED_COLUMNS)


def validate_routes(orders: DataFrame, order_items: DataFrame, site_map: DataFrame,
                    route_legs: DataFrame) -> DataFrame:
    """Kept orders that cannot be back-scheduled, with the reason."""
    return (unroutable_orders(resolved_orders(orders, order_items, site_map), route_legs)
            .select("src_row", "production_site", "delivery_plant", "reason"))


def horizon_demand(line_orders: DataFrame, as_of: date | Column, horizons=(3, 5, 10),
                   keys: tuple[str, ...] = ("line",)) -> DataFrame:
    """Demand per line and order item, in total and up to each working-day cutoff.

    One aggregation with conditional sums counts every row once (no self-join
    per horizon). Overdue rows count in every horizon, undated rows in none.
    """
    qty = zero_if_null(F.col("orders_quantity"))
    cutoffs = horizon_cutoffs(as_of, horizons)
    sums = [sum_quantity(qty).alias("orders_quantity")]
    sums += [sum_quantity(F.when(F.col("dispatch_date") <= cutoffs[h], qty)).alias(f"orders_quantity_{h}_days")
             for h in horizons]
    return line_orders.groupBy(*keys, *ITEM_KEY).agg(*sums)


def copies_by_date(orders: DataFrame, content: list[str], dates: list[date]) -> DataFrame:
    """Every distinct row of several dated exports once, with its number of copies on each of ``dates``.

    Rows are told apart by order item and ``content``; ``copies`` follows the
    order of ``dates``. The result is partitioned by order item.
    """
    copies = F.array(*[F.count_if(F.col("run_date") == F.lit(d)) for d in dates])
    return (orders.repartition(*ORDER_ITEM_KEY).groupBy(*ORDER_ITEM_KEY, *content)
            .agg(F.min("src_row").alias("src_row"), copies.alias("copies")))


def demand_by_date(line_orders: DataFrame, n_dates: int, keys: tuple[str, ...] = ("line",)) -> DataFrame:
    """Demand per line and order item on each date, from rows with their :func:`copies_by_date`.

    ``orders_quantity`` has one sum for each date, NULL where the item has no row.
    """
    qty = zero_if_null(F.col("orders_quantity"))
    sums = [F.sum(F.when(F.col("copies")[i] > 0, qty * F.col("copies")[i])).cast(QUANTITY_TYPE) for i in range(n_dates)]
    return line_orders.groupBy(*keys, *ITEM_KEY).agg(F.array(*sums).alias("orders_quantity"))


def pool_general_demand(line_orders: DataFrame) -> DataFrame:
    """General demand of each line pooled per material and delivery plant."""
    return (line_orders.where(F.col("special_stock_indicator") == GENERAL_CLASS)
            .groupBy("line", "mat_number", "delivery_plant")
            .agg(sum_quantity(F.col("orders_quantity")).alias("orders_quantity"),
                 F.count_distinct("customer_order_number", "customer_order_position").alias("n_orders"),
                 F.min_by("mat_description", F.when(F.col("mat_description").isNotNull(),
                                                    F.col("src_row"))).alias("mat_description")))


def list_due_orders(line_orders: DataFrame, line: str, limit: date) -> DataFrame:
    """Order rows of one line due for dispatch on or before ``limit``; undated rows excluded."""
    return (line_orders.where((F.col("line") == line) & (F.col("dispatch_date") <= F.lit(limit)))
            .select("src_row", "mat_number", "customer_order_number", "customer_order_position",
                    "orders_quantity"))


def order_keys(orders: DataFrame) -> DataFrame:
    """Distinct order numbers of an order book, the key set of remote lookups."""
    return orders.select("customer_order_number").distinct()


def lookup_order_items(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """All items of the given orders, first copy winning, including items not in the book."""
    return dedupe_keep_first(order_items.join(order_keys(orders), "customer_order_number", "left_semi"))


def lookup_requirement_class(orders: DataFrame, requirements: DataFrame) -> DataFrame:
    """Requirement class of all items of the given orders, first copy winning."""
    return first_requirement_class(requirements.join(order_keys(orders), "customer_order_number", "left_semi"))


def first_requirement_class(requirements: DataFrame) -> DataFrame:
    """Requirement class of every order item, first copy winning."""
    return keep_first(requirements.select("src_row", *ORDER_ITEM_KEY, "special_stock_indicator"), ORDER_ITEM_KEY)
