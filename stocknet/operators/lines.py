"""Which production line a row belongs to: a controller set plus description prefixes.

The rule table is exploded to one row per (line, controller), size-checked and
broadcast, then joined on the controller; the prefix test is a higher-order
``exists`` evaluated in the JVM, so a row that meets two prefixes of one line
still yields one row for that line. All lines are tagged in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocknet.functions.rules import DUMMY_MATERIAL_PREFIX, starts_with_any


def rules_by_controller(line_rules: DataFrame) -> DataFrame:
    """One row per (line, controller) with the line's department and prefixes."""
    return line_rules.select(
        "line", "department", "prefixes",
        F.explode(F.array_distinct("controllers")).alias("_controller"))


def tag_lines(df: DataFrame, line_rules: DataFrame, same_department: bool = False, keep: str | None = None) -> DataFrame:
    """Rows of ``df`` paired with every line whose rule they meet.

    The controller must equal one of the line's controllers exactly and
    ``mat_description`` must start with one of its prefixes. With
    ``same_department`` the row's own ``department`` must also be the line's.
    Adds ``line`` (and ``department`` when ``df`` has none). Rows without a line
    are dropped, except those where the column ``keep`` is true.
    """
    rules = rules_by_controller(line_rules)
    if same_department:
        rules = rules.withColumnRenamed("department", "_line_department")
    cond = F.col("mrp_controller") == F.col("_controller")
    if same_department:
        cond = cond & (F.col("department") == F.col("_line_department"))
    cond = cond & starts_with_any(F.col("mat_description"), F.col("prefixes"))
    tagged = df.join(rules, cond, "inner") if keep is None else df.join(rules, cond, "left").where(F.col("line").isNotNull() | F.col(keep))
    return tagged.drop("_controller", "prefixes", "_line_department")


def assign_lines(open_orders: DataFrame, line_rules: DataFrame) -> DataFrame:
    """Tag every raw open-order row of every snapshot with each line whose rule it meets."""
    return (tag_lines(open_orders.select("src_row", "snapshot_date", "mrp_controller", "mat_description"),
                      line_rules)
            .select("src_row", "line", "department", "snapshot_date"))


def filter_line_orders(prepared_orders: DataFrame, line_rules: DataFrame, keep: str | None = None) -> DataFrame:
    """Prepared orders of each line; a row may belong to several lines.

    Dummy ``99`` materials are kept here: that exclusion applies to the safety
    master only. ``keep`` as in :func:`tag_lines`.
    """
    return tag_lines(prepared_orders, line_rules, keep=keep)


def filter_safety_rows(safety_stock: DataFrame, line_rules: DataFrame) -> DataFrame:
    """Safety master rows of each line (same department), without dummy materials."""
    rows = safety_stock.where(~F.coalesce(F.col("mat_number").startswith(DUMMY_MATERIAL_PREFIX),
                                          F.lit(False)))
    return tag_lines(rows, line_rules, same_department=True)


def department_locations(line_rules: DataFrame) -> DataFrame:
    """Finished-goods storage locations per department, from its lines' rules."""
    return (line_rules.select("department", F.explode("storage_locations").alias("storage_location"))
                      .distinct())


def line_rule_overlap(open_orders: DataFrame, line_rules: DataFrame) -> DataFrame:
    """Order rows claimed by two or more lines of the same department.

    Such rows are netted in each of those lines, so their supply is counted
    once per line; the list shows where line rules overlap. The line list per
    row is bounded by the number of lines of a department.
    """
    return (assign_lines(open_orders, line_rules)
            .groupBy("src_row", "snapshot_date", "department")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.sort_array(F.collect_list("line")).alias("lines"))
            .where(F.col("n_lines") >= 2))
