"""Data-quality checks of the planning exports, run before netting.

Each check is a grouped aggregation or a key join over whole tables. Repeat
detection aggregates in two levels (first per distinct row content, then per
key), so no group's rows are ever collected into one list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocknet.functions.parsing import blank_to_null, parse_dayfirst_date, parse_locale_quantity, strip_whitespace, utc_date
from stocknet.functions.rules import is_bound_indicator, stock_class
from stocknet.operators.cleaning import ORDER_ITEM_KEY, dedupe_keep_first, distinct_po_links, keep_first
from stocknet.operators.demand import ORDER_TEXT_COLUMNS
from stocknet.operators.lines import rules_by_controller
from stocknet.operators.supply import PO_KEY

SNAPSHOT_KEY = ["snapshot_date", *ORDER_ITEM_KEY]


def parse_dayfirst_dates(open_orders: DataFrame) -> DataFrame:
    return open_orders.select("src_row", "dispatch_date_original",
                              parse_dayfirst_date("dispatch_date_original").alias("dispatch_date"))


def parse_locale_quantities(open_orders: DataFrame) -> DataFrame:
    return open_orders.select("src_row", "orders_quantity",
                              parse_locale_quantity("orders_quantity").alias("orders_quantity_value"))


def duplicate_order_rows(open_orders: DataFrame) -> DataFrame:
    """Order items appearing more than once in one daily export; ``exact`` when
    all copies agree in every column but ``src_row`` and ``exported_at``."""
    variants = open_orders.groupBy("snapshot_date", *ORDER_TEXT_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (variants.groupBy(*SNAPSHOT_KEY)
            .agg(F.sum("_n").alias("n_rows"),
                 F.count(F.lit(1)).alias("_variants"),
                 (F.count_distinct("orders_quantity")
                  + F.max(F.col("orders_quantity").isNull().cast("int"))).alias("n_quantities"))
            .where(F.col("n_rows") >= 2)
            .select(*SNAPSHOT_KEY, "n_rows", F.col("n_quantities").cast("bigint").alias("n_quantities"),
                    (F.col("_variants") == 1).alias("exact")))


def order_item_conflicts(order_items: DataFrame) -> DataFrame:
    """Order items loaded more than once, with first and last plant and indicator."""
    variants = (order_items.groupBy(*ORDER_ITEM_KEY, "delivery_plant", "special_stock_indicator")
                .agg(F.count(F.lit(1)).alias("_n"), F.min("src_row").alias("_lo"), F.max("src_row").alias("_hi")))
    return (variants.groupBy(*ORDER_ITEM_KEY)
            .agg(F.sum("_n").alias("n_rows"),
                 F.min_by("delivery_plant", "_lo").alias("first_plant"),
                 F.max_by("delivery_plant", "_hi").alias("last_plant"),
                 F.min_by("special_stock_indicator", "_lo").alias("first_indicator"),
                 F.max_by("special_stock_indicator", "_hi").alias("last_indicator"),
                 (F.count(F.lit(1)) > 1).alias("conflict"))
            .where(F.col("n_rows") >= 2))


def safety_stock_conflicts(safety_stock: DataFrame) -> DataFrame:
    """(department, material, plant) repeated in the safety master."""
    return (safety_stock.where(F.col("mat_number").isNotNull() & F.col("plant").isNotNull())
            .groupBy("department", "mat_number", "plant")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("safety_stock").alias("n_values"),
                 F.min_by("safety_stock", "src_row").isNull().alias("first_is_null"))
            .where(F.col("n_rows") >= 2))


def kanban_key_mismatch(kanban: DataFrame, safety_stock: DataFrame) -> DataFrame:
    """Kanban rows whose material key is not clean text (outer white space or a
    ``.0`` suffix), and whether the repaired key is known to the safety master."""
    repaired = F.regexp_replace(strip_whitespace("mat_number"), r"\.0$", "")
    rows = (kanban.select("src_row", "mat_number", repaired.alias("repaired"))
            .where(F.col("mat_number") != F.col("repaired")))
    known = (safety_stock.select(F.col("mat_number").alias("repaired")).where(F.col("repaired").isNotNull())
             .distinct().withColumn("matches_master", F.lit(True)))
    return (rows.join(known, "repaired", "left")
            .select("src_row", "mat_number", "repaired",
                    F.coalesce(F.col("matches_master"), F.lit(False)).alias("matches_master")))


def controller_coverage(open_orders: DataFrame, site_map: DataFrame, line_rules: DataFrame) -> DataFrame:
    """Rows per planner code, whether the site map knows it, and how many lines list it."""
    counts = open_orders.groupBy("mrp_controller").agg(F.count(F.lit(1)).alias("n_rows"))
    mapped = site_map.select("mrp_controller").distinct().withColumn("_mapped", F.lit(True))
    in_lines = (rules_by_controller(line_rules).groupBy(F.col("_controller").alias("mrp_controller"))
                .agg(F.count_distinct("line").alias("_n_lines")))
    return (counts.join(mapped, "mrp_controller", "left")
            .join(in_lines, "mrp_controller", "left")
            .select("mrp_controller", "n_rows",
                    F.coalesce(F.col("_mapped"), F.lit(False)).alias("mapped"),
                    F.coalesce(F.col("_n_lines"), F.lit(0)).cast("bigint").alias("n_lines")))


def late_export_rows(open_orders: DataFrame) -> DataFrame:
    """Rows exported (UTC date) after the day of their snapshot."""
    late = F.datediff(utc_date("exported_at"), F.col("snapshot_date"))
    return (open_orders.select("src_row", "snapshot_date", "exported_at", late.alias("days_late"))
            .where(F.col("days_late") >= 1))


def data_quality_report(open_orders: DataFrame, site_map: DataFrame) -> DataFrame:
    """Daily counts of repeats, unparsable values, unknown controllers and late rows."""
    mapped = site_map.select("mrp_controller").distinct().withColumn("_mapped", F.lit(True))
    rows = open_orders.join(mapped, "mrp_controller", "left")
    flags = rows.select(
        "snapshot_date", *ORDER_TEXT_COLUMNS,
        parse_locale_quantity("orders_quantity").isNull().cast("int").alias("_bad_q"),
        parse_dayfirst_date("dispatch_date_original").isNull().cast("int").alias("_bad_d"),
        F.col("_mapped").isNull().cast("int").alias("_unknown"),
        blank_to_null("mat_description").isNull().cast("int").alias("_no_desc"),
        (utc_date("exported_at") > F.col("snapshot_date")).cast("int").alias("_late"))
    per_content = (flags.groupBy("snapshot_date", *ORDER_TEXT_COLUMNS)
                   .agg(F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(c) for c in
                                                         ("_bad_q", "_bad_d", "_unknown", "_no_desc", "_late")]))
    return (per_content.groupBy("snapshot_date")
            .agg(F.sum("_n").alias("n_rows"), F.sum(F.col("_n") - 1).alias("n_repeats"),
                 F.sum("_bad_q").alias("n_bad_quantity"), F.sum("_bad_d").alias("n_bad_date"),
                 F.sum("_unknown").alias("n_unknown_controller"),
                 F.sum("_no_desc").alias("n_missing_description"), F.sum("_late").alias("n_late"))
            .select("snapshot_date", *[F.col(c).cast("bigint").alias(c) for c in
                                       ("n_rows", "n_repeats", "n_bad_quantity", "n_bad_date",
                                        "n_unknown_controller", "n_missing_description", "n_late")]))


def quarantine_bad_orders(orders_snapshot: DataFrame, order_items: DataFrame, site_map: DataFrame) -> DataFrame:
    """The day's order rows failing validation, with every reason in a fixed order.

    The first four reasons drop a row from netting; the last two only flag it.
    """
    mapped = site_map.select("mrp_controller").distinct().withColumn("_mapped", F.lit(True))
    items = dedupe_keep_first(order_items.join(orders_snapshot.select("customer_order_number").distinct(),
                                               "customer_order_number", "left_semi"))
    rows = (orders_snapshot.join(mapped, "mrp_controller", "left")
            .join(items.select(*ORDER_ITEM_KEY, F.lit(True).alias("_has_item"), "delivery_plant"),
                  ORDER_ITEM_KEY, "left"))
    checks = [
        ("no_material", blank_to_null("mat_number").isNull()),
        ("unknown_controller", F.col("_mapped").isNull()),
        ("no_order_item", F.col("_has_item").isNull()),
        ("no_plant", F.col("_has_item").isNotNull() & blank_to_null("delivery_plant").isNull()),
        ("bad_quantity", parse_locale_quantity("orders_quantity").isNull()),
        ("bad_date", parse_dayfirst_date("dispatch_date_original").isNull()),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda r: r.isNotNull())
    return (rows.select("src_row", *ORDER_ITEM_KEY, reasons.alias("reasons"))
            .where(F.size("reasons") > 0))


def transit_link_audit(transit_snapshot: DataFrame, po_links: DataFrame) -> DataFrame:
    """Transit rows whose bound flag and sales link disagree, or whose quantity cannot count."""
    linked = distinct_po_links(po_links).select(*PO_KEY).distinct().withColumn("_linked", F.lit(True))
    rows = transit_snapshot.join(linked, PO_KEY, "left")
    bound = is_bound_indicator(F.col("special_stock_indicator"))
    has_link = F.col("_linked").isNotNull()
    issues = F.filter(F.array(
        F.when(bound & ~has_link, F.lit("e_without_link")),
        F.when(~bound & has_link, F.lit("link_without_e")),
        F.when(F.coalesce(F.col("transit_quantity") <= 0, F.lit(True)), F.lit("non_positive"))),
        lambda r: r.isNotNull())
    return (rows.select("src_row", F.explode(issues).alias("issue"), *PO_KEY))


def requirement_class_mismatch(order_items: DataFrame, requirements: DataFrame) -> DataFrame:
    """Items whose first-copy indicator differs between the item and requirement tables."""
    items = dedupe_keep_first(order_items).select(
        *ORDER_ITEM_KEY, stock_class(F.col("special_stock_indicator")).alias("item_indicator"))
    reqs = keep_first(requirements.select("src_row", *ORDER_ITEM_KEY, "special_stock_indicator"),
                      ORDER_ITEM_KEY).select(
        *ORDER_ITEM_KEY, stock_class(F.col("special_stock_indicator")).alias("requirement_indicator"))
    return items.join(reqs, ORDER_ITEM_KEY, "inner").where(F.col("item_indicator") != F.col("requirement_indicator"))
