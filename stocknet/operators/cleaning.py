"""Deduplication of remote and master tables where "first loaded copy wins".

Spark keeps no row order, so every table where "first" matters carries a
``src_row`` load ordinal and the first copy is the one with the lowest value.
All of these are aggregations with map-side partial aggregation, so a
key repeated millions of times is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_ITEM_KEY = ["customer_order_number", "customer_order_position"]
PO_LINK_COLUMNS = ["purchase_order_number", "purchase_order_position",
                   "customer_order_number", "customer_order_position"]


def keep_first(df: DataFrame, keys: list[str], order_col: str = "src_row") -> DataFrame:
    """The whole row with the lowest ``order_col`` per key; later copies are dropped
    even when they conflict. Unlike ``dropDuplicates`` the winner is deterministic."""
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in rest])
    return (df.groupBy(*keys)
              .agg(F.min_by(packed, F.col(order_col)).alias("_first"))
              .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in rest])
              .select(*df.columns))


def dedupe_keep_first(order_items: DataFrame) -> DataFrame:
    """One row per order item of the remote item table, first loaded copy winning."""
    return keep_first(order_items.select("src_row", *ORDER_ITEM_KEY, "delivery_plant",
                                         "special_stock_indicator"), ORDER_ITEM_KEY)


def distinct_po_links(po_links: DataFrame) -> DataFrame:
    """Purchase-to-sales links without exact repeats; one purchase item may keep several sales items."""
    return po_links.select(*PO_LINK_COLUMNS).distinct()


def first_non_null(value: str, order_col: str = "src_row"):
    """Aggregate: the value of the lowest-ordered row where it is not NULL."""
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order_col)))


def first_safety_stock(safety_stock: DataFrame) -> DataFrame:
    """First non-missing description and safety stock per (department, material, plant).

    Chosen column by column, so the two may come from different rows; repeated
    master rows are never summed.
    """
    return (safety_stock
            .where(F.col("mat_number").isNotNull() & F.col("plant").isNotNull())
            .groupBy("department", "mat_number", "plant")
            .agg(first_non_null("mat_description").alias("mat_description"),
                 first_non_null("safety_stock").alias("safety_stock"),
                 F.count(F.lit(1)).alias("n_rows")))
