"""Supply inputs: safety stock (with kanban), goods in transit and stock on hand.

Every supply input is aggregated to its join key before it meets demand, so a
quantity is counted once however many rows carry it, and the later joins are
one-to-one on small, already-reduced tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocknet.functions.parsing import QUANTITY_TYPE, blank_to_null, pad_key, to_quantity
from stocknet.functions.rules import is_bound_indicator
from stocknet.operators.cleaning import distinct_po_links, first_non_null, keep_first
from stocknet.operators.lines import department_locations, filter_safety_rows

PO_KEY = ["purchase_order_number", "purchase_order_position"]
# Widths of the order number and order position keys in the order tables.
ORDER_NUMBER_WIDTH = 10
ORDER_POSITION_WIDTH = 6


def kanban_quantity(kanban: DataFrame) -> DataFrame:
    """Containers times capacity per kanban row; the material key is kept as stored text."""
    return kanban.select("src_row", "mat_number",
                         (F.col("num_of_containers") * F.col("container_capacity")).alias("kanban_quantity"))


def first_kanban(kanban: DataFrame) -> DataFrame:
    """Kanban quantity of the first loaded row of each exact material key."""
    return (keep_first(kanban_quantity(kanban), ["mat_number"])
            .select("mat_number", to_quantity("kanban_quantity").alias("kanban_quantity")))


def kanban_lines(line_rules: DataFrame) -> DataFrame:
    return line_rules.where(F.col("include_kanban")).select("line", "department", "kanban_plant")


def add_kanban_safety(safety_stock: DataFrame, kanban: DataFrame, line_rules: DataFrame) -> DataFrame:
    """Safety rows of kanban departments with the kanban quantity added at the kanban plant.

    A missing kanban row or NULL product adds 0; a NULL safety stock stays NULL.
    """
    plants = kanban_lines(line_rules).select(F.col("department").alias("_dept"),
                                             F.col("kanban_plant").alias("_kanban_plant")).distinct()
    departments = plants.select(F.col("_dept").alias("department")).distinct()
    rows = safety_stock.join(departments, "department", "left_semi")
    at_plant = rows.join(plants, (F.col("department") == F.col("_dept"))
                         & (F.col("plant") == F.col("_kanban_plant")), "left")
    with_kanban = at_plant.join(first_kanban(kanban), "mat_number", "left")
    added = F.when(F.col("_kanban_plant").isNotNull(), F.coalesce(F.col("kanban_quantity"), F.lit(0)))
    safety = to_quantity("safety_stock")
    return with_kanban.select(
        "src_row", "mat_number", "plant", safety.alias("safety_stock"),
        F.coalesce(added, F.lit(0)).cast(QUANTITY_TYPE).alias("kanban_quantity"),
        (safety + F.coalesce(added, F.lit(0))).cast(QUANTITY_TYPE).alias("effective_safety"))


def prepare_safety_stock(safety_stock: DataFrame, kanban: DataFrame, line_rules: DataFrame) -> DataFrame:
    """Effective safety stock per (line, material, plant).

    The first non-NULL value by load order wins; repeated master rows are never
    summed. Lines with kanban add the first kanban row's quantity at their
    kanban plant.
    """
    rows = (filter_safety_rows(safety_stock, line_rules)
            .where(F.col("mat_number").isNotNull() & F.col("plant").isNotNull()))
    rules = line_rules.select("line", "include_kanban", "kanban_plant")
    rows = rows.join(rules, "line", "left").join(first_kanban(kanban), "mat_number", "left")
    uses_kanban = F.coalesce(F.col("include_kanban"), F.lit(False)) & (F.col("plant") == F.col("kanban_plant"))
    added = F.when(uses_kanban, F.coalesce(F.col("kanban_quantity"), F.lit(0))).otherwise(F.lit(0))
    rows = rows.withColumn("safety_stock", (to_quantity("safety_stock") + added).cast(QUANTITY_TYPE))
    return (rows.groupBy("line", "mat_number", "plant")
            .agg(first_non_null("mat_description").alias("mat_description"),
                 first_non_null("safety_stock").alias("safety_stock")))


def link_transit_orders(transit: DataFrame, po_links: DataFrame) -> DataFrame:
    """Each transit row with its distinct linked sales items: one row per link,
    or one row with NULL order columns when the purchase item has none."""
    return transit.join(distinct_po_links(po_links), PO_KEY, "left")


def prepare_transit(transit_snapshot: DataFrame, po_links: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Positive transit split into order-bound and free quantities.

    Bound: indicator exactly ``E`` and the purchase item has a link; summed
    per linked sales item (a purchase item linked to two items credits both).
    Free: everything else, summed per (department, material, plant). Rows that
    differ in the columns ``by``, such as snapshot dates, are kept apart.
    """
    rows = transit_snapshot.where((F.col("transit_quantity") > 0)
                                  & F.col("mat_number").isNotNull() & F.col("plant").isNotNull())
    links = distinct_po_links(po_links)
    linked_keys = links.select(*PO_KEY).distinct().withColumn("_linked", F.lit(True))
    flagged = rows.join(linked_keys, PO_KEY, "left")
    bound_flag = is_bound_indicator(F.col("special_stock_indicator")) & F.col("_linked").isNotNull()
    qty = to_quantity("transit_quantity")
    bound = (flagged.where(bound_flag).join(links, PO_KEY, "inner")
             .groupBy(*by, "department", "mat_number", "plant", "customer_order_number", "customer_order_position")
             .agg(F.sum(qty).cast(QUANTITY_TYPE).alias("transit_quantity")))
    free = (flagged.where(~bound_flag)
            .groupBy(*by, "department", "mat_number", "plant")
            .agg(F.sum(qty).cast(QUANTITY_TYPE).alias("transit_quantity"))
            .select(*by, "department", "mat_number", "plant",
                    F.lit(None).cast("string").alias("customer_order_number"),
                    F.lit(None).cast("string").alias("customer_order_position"), "transit_quantity"))
    return bound.unionByName(free)


def normalise_stock_keys(stock: DataFrame) -> DataFrame:
    """Stock order keys with blanks as NULL and zero-padded to the order table's widths."""
    return (stock.withColumn("customer_order_number", pad_key("customer_order_number", ORDER_NUMBER_WIDTH))
                 .withColumn("customer_order_position", pad_key("customer_order_position", ORDER_POSITION_WIDTH)))


def prepare_stock(stock_snapshot: DataFrame, line_rules: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Usable stock per department: bound to an order item (at any plant) or free per plant.

    A stock row counts for every department whose lines list its storage
    location. NULL quantities add nothing; an all-NULL group gives 0. Rows that
    differ in the columns ``by``, such as snapshot dates, are kept apart.
    """
    locations = department_locations(line_rules)
    rows = (normalise_stock_keys(stock_snapshot.where(F.col("mat_number").isNotNull()))
            .join(locations, "storage_location", "inner"))
    qty = F.coalesce(F.sum(to_quantity("stock_quantity")), F.lit(0)).cast(QUANTITY_TYPE).alias("stock_quantity")
    bound = (rows.where(F.col("customer_order_number").isNotNull())
             .groupBy(*by, "department", "mat_number", "customer_order_number", "customer_order_position")
             .agg(qty)
             .withColumn("delivery_plant", F.lit(None).cast("string")))
    free = (rows.where(F.col("customer_order_number").isNull())
            .groupBy(*by, "department", "mat_number", "delivery_plant")
            .agg(qty)
            .withColumn("customer_order_number", F.lit(None).cast("string"))
            .withColumn("customer_order_position", F.lit(None).cast("string")))
    cols = [*by, "department", "mat_number", "delivery_plant", "customer_order_number",
            "customer_order_position", "stock_quantity"]
    return bound.select(*cols).unionByName(free.select(*cols))


def sum_general_transit(transit_snapshot: DataFrame) -> DataFrame:
    """Positive transit not flagged ``E``, summed per (department, plant, material)."""
    return (transit_snapshot
            .where((F.col("transit_quantity") > 0)
                   & ~is_bound_indicator(F.col("special_stock_indicator"))
                   & F.col("department").isNotNull() & F.col("plant").isNotNull()
                   & F.col("mat_number").isNotNull())
            .groupBy("department", "plant", "mat_number")
            .agg(F.sum(to_quantity("transit_quantity")).cast(QUANTITY_TYPE).alias("transit_quantity"),
                 F.count(F.lit(1)).alias("n_rows")))


def is_free_stock_row():
    return blank_to_null(F.col("customer_order_number")).isNull()


def sum_general_stock(stock: DataFrame) -> DataFrame:
    """Stock with no order number, summed per (snapshot, material, plant) over all locations."""
    return (stock.where(is_free_stock_row() & F.col("mat_number").isNotNull()
                        & F.col("delivery_plant").isNotNull())
            .groupBy("snapshot_date", "mat_number", "delivery_plant")
            .agg(F.coalesce(F.sum(to_quantity("stock_quantity")), F.lit(0)).cast(QUANTITY_TYPE)
                 .alias("stock_quantity")))


def inspect_free_stock(stock_snapshot: DataFrame) -> DataFrame:
    """Stock rows with no order number, in every location, unaggregated."""
    return stock_snapshot.where(is_free_stock_row()).select(
        "src_row", "mat_number", "stock_quantity", "delivery_plant", "storage_location")


def inspect_material_transit(transit_snapshot: DataFrame, po_links: DataFrame, mat_number: str,
                             top: int = 25) -> DataFrame:
    """The first ``top`` linked transit rows of one material, unfiltered, with their rank."""
    ordering = [F.col("src_row").asc(), F.col("customer_order_number").asc_nulls_last(),
                F.col("customer_order_position").asc_nulls_last()]
    rows = link_transit_orders(transit_snapshot.where(F.col("mat_number") == mat_number), po_links)
    first = rows.orderBy(*ordering).limit(top)
    return first.select(F.row_number().over(Window.orderBy(*ordering)).alias("rank"),
                        "src_row", "plant", "transit_quantity", "special_stock_indicator",
                        "purchase_order_number", "customer_order_number", "customer_order_position")
