"""The daily netting run: prepare inputs, net every line, write positions and KPI history.

One run reads one dated snapshot of each daily export. The route check runs
first as its own small job; only when it passes are positions written, and
the KPIs are computed from the written positions (which also cuts lineage,
so a lost executor never forces the netting plan to be recomputed).
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from stocknet.functions.parsing import QUANTITY_TYPE
from stocknet.functions.rules import GENERAL_CLASS, GROUPED_ORDERS
from stocknet.operators.demand import resolved_orders, schedule_resolved
from stocknet.operators.schedule import UnroutableOrdersError
from stocknet.operators.lines import filter_line_orders
from stocknet.operators.netting import DEFAULT_HORIZONS, line_items, line_kpis, net_items, net_positions, run_kpis
from stocknet.operators.supply import first_kanban, prepare_safety_stock, prepare_stock, prepare_transit
from stocknet.session import stored
from stocknet.sources.sinks import (append_kpi_history, read_history, read_if_exists,
                                    read_positions, write_positions)
from stocknet.sources.tables import PlanningTables, scan_snapshot


@dataclass(frozen=True)
class NettingInputs:
    """Everything one run nets, already reduced to its join keys."""

    line_orders: DataFrame
    safety: DataFrame
    transit: DataFrame
    stock: DataFrame
    line_rules: DataFrame


def select_lines(line_rules: DataFrame, departments: list[str] | None = None,
                 lines: list[str] | None = None) -> DataFrame:
    out = line_rules
    if departments is not None:
        out = out.where(F.col("department").isin(departments))
    if lines is not None:
        out = out.where(F.col("line").isin(lines))
    return out


def netting_inputs(tables: PlanningTables, as_of: date, line_rules: DataFrame | None = None,
                   validate: bool = False, resolved: DataFrame | None = None) -> NettingInputs:
    """Prepared demand and supply of one snapshot for the given lines.

    ``resolved`` may carry the snapshot's orders already resolved (and
    persisted by the caller), so the route check and the netting share them.
    """
    rules = tables.line_rules if line_rules is None else line_rules
    if resolved is None:
        resolved = resolved_orders(scan_snapshot(tables.open_orders, as_of), tables.order_items, tables.site_map)
    prepared = schedule_resolved(resolved, tables.route_legs, validate=validate)
    departments = rules.select("department").distinct()
    return NettingInputs(
        line_orders=filter_line_orders(prepared, rules),
        safety=prepare_safety_stock(tables.safety_stock, tables.kanban, rules),
        transit=prepare_transit(scan_snapshot(tables.transit, as_of).join(departments, "department", "left_semi"),
                                tables.po_links),
        stock=prepare_stock(scan_snapshot(tables.stock, as_of), rules),
        line_rules=rules)


def positions_for(tables: PlanningTables, as_of: date, horizons=DEFAULT_HORIZONS,
                  line_rules: DataFrame | None = None, validate: bool = False,
                  resolved: DataFrame | None = None) -> DataFrame:
    inputs = netting_inputs(tables, as_of, line_rules, validate, resolved)
    return net_positions(inputs.line_orders, inputs.safety, inputs.transit, inputs.stock,
                         inputs.line_rules, as_of, horizons)


def snapshot_dates(tables: PlanningTables) -> list[date]:
    """Dates of the order book's snapshots, oldest first."""
    return sorted(r["snapshot_date"] for r in tables.open_orders.select("snapshot_date").distinct().collect())


def dated(df: DataFrame, dates: list[date]) -> DataFrame:
    """Rows of several daily exports, with their date as ``run_date``; no other date is read."""
    return df.where(F.col("snapshot_date").isin(dates)).withColumnRenamed("snapshot_date", "run_date")


def items_by_date(tables: PlanningTables, dates: list[date], horizons=DEFAULT_HORIZONS, flag: str | None = None) -> DataFrame:
    """Demand of each line's order items on each of ``dates``.

    With ``flag``, orders that cannot be back-scheduled do not fail the query:
    a column of that name marks them, and they are kept even without a line.
    """
    by, marked = ("run_date",), () if flag is None else (flag,)
    resolved = resolved_orders(dated(tables.open_orders, dates), tables.order_items, tables.site_map)
    line_orders = filter_line_orders(schedule_resolved(resolved, tables.route_legs, by=by, flag=flag), tables.line_rules, keep=flag)
    return line_items(line_orders, tables.line_rules, F.col("run_date"), horizons, (*by, *marked))


def positions_by_date(tables: PlanningTables, dates: list[date], horizons=DEFAULT_HORIZONS,
                      items: DataFrame | None = None) -> DataFrame:
    """Positions of every line on each of ``dates``, netted in one plan, with their ``run_date``.

    The date is a key of every join and sum, so each table is read once for
    all dates and the plan does not grow with their number. ``items`` may carry
    the :func:`items_by_date` of those dates.
    """
    by, rules = ("run_date",), tables.line_rules
    if items is None:
        items = items_by_date(tables, dates, horizons)
    safety = (prepare_safety_stock(tables.safety_stock, tables.kanban, rules)
              .withColumn("run_date", F.explode(F.array(*map(F.lit, dates)))))
    departments = rules.select("department").distinct()
    transit = prepare_transit(dated(tables.transit, dates).join(departments, "department", "left_semi"), tables.po_links, by)
    stock = prepare_stock(dated(tables.stock, dates), rules, by)
    return net_items(items, safety, transit, stock, rules, horizons, by)


def run_departments(tables: PlanningTables, as_of: date, positions_path: str, history_path: str,
                    departments: list[str] | None = None, horizons=DEFAULT_HORIZONS) -> DataFrame:
    """Net the lines of the given departments (all when None) for ``as_of``.

    Raises before writing anything if an order cannot be back-scheduled.
    Writes the positions of every line in the run and the day's KPI rows, then
    returns those KPI rows read back from the history. An unknown department
    selects no line: nothing is written and no rows come back.
    """
    spark = tables.spark
    rules = select_lines(tables.line_rules, departments)
    run_lines = [r["line"] for r in rules.select("line").collect()]
    if not run_lines:
        return read_history(spark, history_path, horizons).limit(0)
    # The snapshot's resolved orders feed both the route check and the netting;
    # keep them for the length of the run only. A lost executor's share is
    # recomputed from lineage.
    resolved = resolved_orders(scan_snapshot(tables.open_orders, as_of), tables.order_items,
                               tables.site_map).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        positions = positions_for(tables, as_of, horizons, rules, validate=True, resolved=resolved)
        write_positions(positions, positions_path, rules.select("department", "line"))
    finally:
        resolved.unpersist()
    written = read_positions(spark, positions_path, horizons).where(F.col("line").isin(run_lines))
    kpis = line_kpis(written, rules, as_of, horizons)
    append_kpi_history(kpis, history_path, horizons)
    return (read_history(spark, history_path, horizons)
            .where((F.col("run_date") == F.lit(as_of)) & F.col("line").isin(run_lines)))


_LOG_SCHEMA = StructType([StructField("run_date", DateType())])


def finished_dates(spark: SparkSession, log_path: str) -> set[date]:
    log = read_if_exists(spark, log_path, _LOG_SCHEMA)
    return set() if log is None else {r["run_date"] for r in log.distinct().collect()}


def backfill_kpi_history(tables: PlanningTables, history_path: str, positions_path: str, log_path: str,
                         horizons=DEFAULT_HORIZONS, stop_after: int | None = None, together: int = 31) -> list[date]:
    """Run every snapshot date of the order book, oldest first, into the history.

    Up to ``together`` dates are netted in one plan, and their history rows
    appear in one step. Dates are recorded in the completion log only after
    that, so a restart skips finished dates and redoes interrupted ones
    completely, never duplicating any. The positions table ends with those of
    the last date. A date whose route check fails raises after the dates before
    it are done: it is recorded nowhere and stops the backfill. ``stop_after``
    ends the call after that many dates, as an orderly stop. Returns the dates
    run by this call.
    """
    spark = tables.spark
    done = finished_dates(spark, log_path)
    pending = [d for d in snapshot_dates(tables) if d not in done][:stop_after]
    for at in range(0, len(pending), together):
        dates = pending[at:at + together]
        # Order rows are read once, for the route check and the netting; only their sums by order item are kept.
        items = items_by_date(tables, dates, horizons, flag="_stuck").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            stuck = items.where("_stuck").agg(F.min("run_date")).first()[0]
            if finished := [d for d in dates if stuck is None or d < stuck]:
                _run_dates(tables, finished, items.where(F.col("run_date").isin(finished)).drop("_stuck"), history_path, positions_path, horizons)
                spark.createDataFrame([(d,) for d in finished], _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_path)
            if stuck is not None:
                resolved = resolved_orders(dated(tables.open_orders, [stuck]), tables.order_items, tables.site_map)
                schedule_resolved(resolved, tables.route_legs, validate=True)
                raise UnroutableOrdersError(f"orders of {stuck} cannot be back-scheduled")
        finally:
            items.unpersist()
    return pending


def _run_dates(tables: PlanningTables, dates: list[date], items: DataFrame, history_path: str, positions_path: str, horizons) -> None:
    """Write the KPIs of all ``dates`` and the positions of the last one, all from one netting."""
    positions = stored(positions_by_date(tables, dates, horizons, items), "dated-positions")
    lines = tables.line_rules.select("department", "line")
    write_positions(positions.where(F.col("run_date") == F.lit(dates[-1])).drop("run_date"), positions_path, lines)
    runs = lines.withColumn("run_date", F.explode(F.array(*map(F.lit, dates))))
    append_kpi_history(run_kpis(positions, runs, horizons), history_path, horizons)


POSITION_PLACE = ["line", "mat_number", "delivery_plant", "_number", "_position"]


def orders_in_place(line_orders: DataFrame) -> DataFrame:
    """Line orders with the key (``POSITION_PLACE``) of the position that nets them."""
    special = F.col("special_stock_indicator") != GENERAL_CLASS
    return line_orders.withColumns({
        "_number": F.when(special, F.col("customer_order_number")).otherwise(F.lit(GROUPED_ORDERS)),
        "_position": F.when(special, F.col("customer_order_position")).otherwise(F.lit(""))})


def positions_in_place(positions: DataFrame) -> DataFrame:
    """Positions with their key in the form that joins with ``orders_in_place``."""
    return positions.withColumns({"_number": F.col("customer_order_number"),
                                  "_position": F.coalesce("customer_order_position", F.lit(""))})


def described_positions(tables: PlanningTables, as_of: date, horizons=DEFAULT_HORIZONS) -> DataFrame:
    """Netted positions with material description and stock class, for reading by eye.

    The order's text comes first (of the lowest order number, position and load
    order), the safety master's second. Descriptions are looked up by position,
    so they never split or merge positions.
    """
    inputs = netting_inputs(tables, as_of)
    positions = net_positions(inputs.line_orders, inputs.safety, inputs.transit, inputs.stock, inputs.line_rules, as_of,
                              horizons)
    item = ["customer_order_number", "customer_order_position"]
    text = F.struct("mat_description", "special_stock_indicator")
    ordered = (orders_in_place(inputs.line_orders)
               .groupBy(POSITION_PLACE).agg(F.min_by(text, F.struct(*item, "src_row")).alias("_text")))
    master = inputs.safety.select("line", "mat_number", F.col("plant").alias("delivery_plant"),
                                  F.col("mat_description").alias("_master"))
    return (positions_in_place(positions).join(ordered, POSITION_PLACE, "left").join(master, ["line", "mat_number", "delivery_plant"], "left")
            .withColumns({"mat_description": F.coalesce("_text.mat_description", "_master"),
                          "special_stock_indicator": F.coalesce("_text.special_stock_indicator", F.lit(GENERAL_CLASS))})
            .select("department", "line", "mat_number", "mat_description", "delivery_plant", *item, "special_stock_indicator",
                    *[c for c in positions.columns if c not in ("department", "line", "mat_number", "delivery_plant", *item)]))


def kanban_cover(positions: DataFrame, kanban: DataFrame, line_rules: DataFrame) -> DataFrame:
    """How much of each line's shortage its kanban cycles absorb, per general position at the kanban plant."""
    short = F.col("to_be_produced_gr_c")
    totals = positions.groupBy("line").agg(F.sum(short).alias("_line_short"))
    rules = line_rules.where("include_kanban").select("line", F.col("kanban_plant").alias("delivery_plant"))
    covered = F.least(short, F.col("kanban_quantity"))
    return (positions.where(F.col("customer_order_position").isNull()).join(rules, ["line", "delivery_plant"])
            .join(first_kanban(kanban).where("kanban_quantity > 0"), "mat_number").join(totals, "line")
            .select("line", "mat_number", F.col("delivery_plant").alias("kanban_plant"), "orders_quantity", "to_be_produced_gr_c",
                    F.col("kanban_quantity").cast(QUANTITY_TYPE).alias("kanban_quantity"),
                    covered.cast(QUANTITY_TYPE).alias("kanban_covered"),
                    (short - covered).cast(QUANTITY_TYPE).alias("still_short"),
                    F.try_divide(covered.cast("double"), F.col("_line_short").cast("double")).alias("share_of_line")))
