"""Ready-to-run jobs over a folder of planning tables.

Each job takes ``(spark, root)``, where ``root`` holds one ``<table>.parquet``
per table, and returns a DataFrame. Run parameters have the defaults of the
standard daily run below; the run date can be changed per session with the
setting ``stocknet.as_of`` (ISO date). Jobs that write tables put them in a
fresh folder under ``stocknet.output.dir`` (or the session's checkpoint
folder), and return what they wrote, read back.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocknet.operators import cleaning, demand, lines, netting, schedule, supply
from stocknet.plans import audits, daily_run, order_book, refresh, reports, supply_use
from stocknet.session import fresh_folder, run_date
from stocknet.sources import records, sinks
from stocknet.sources import tables as table_io
from stocknet.sources.lookups import store_by_order
from stocknet.sources.tables import PlanningTables, scan_snapshot

# Parameters of the standard daily run.
DEFAULT_AS_OF = date(2026, 3, 9)
HORIZONS = (3, 5, 10)
EXAMPLE_LINE = "PR_1"
DUE_LIMIT = date(2026, 3, 23)
INSPECTED_MATERIAL = "3000000000"
EXAMPLE_DEPARTMENT = "weld"
SLICE_PLANT = "4100"


def _ctx(spark: SparkSession, root: str) -> tuple[PlanningTables, date]:
    return PlanningTables(spark, root), run_date(spark, DEFAULT_AS_OF)


def _prepared(t: PlanningTables, as_of: date) -> DataFrame:
    return demand.prepare_orders(scan_snapshot(t.open_orders, as_of), t.order_items, t.site_map, t.route_legs)


# --- cleaning and deduplication -------------------------------------------------

def dedupe_keep_first(spark: SparkSession, root: str) -> DataFrame:
    """First loaded copy of every order item of the remote item table."""
    return cleaning.dedupe_keep_first(PlanningTables(spark, root).order_items)


def distinct_po_links(spark: SparkSession, root: str) -> DataFrame:
    """Purchase-to-sales links without exact repeats."""
    return cleaning.distinct_po_links(PlanningTables(spark, root).po_links)


def first_safety_stock(spark: SparkSession, root: str) -> DataFrame:
    """First non-missing description and safety stock per department, material and plant."""
    return cleaning.first_safety_stock(PlanningTables(spark, root).safety_stock)


# --- demand -----------------------------------------------------------------------

def prepare_orders(spark: SparkSession, root: str) -> DataFrame:
    """The day's open orders, typed, with site, plant, class and dispatch date."""
    t, as_of = _ctx(spark, root)
    return _prepared(t, as_of)


def enrich_orders(spark: SparkSession, root: str) -> DataFrame:
    """The day's open-order rows with delivery plant and indicator of their item."""
    t, as_of = _ctx(spark, root)
    return (demand.enrich_orders(scan_snapshot(t.open_orders, as_of), t.order_items)
            .select("src_row", "customer_order_number", "customer_order_position",
                    "delivery_plant", "special_stock_indicator"))


def enrich_order_history(spark: SparkSession, root: str) -> DataFrame:
    """The order rows of every export with plant, indicator and requirement class, from lookups stored by order item."""
    t = PlanningTables(spark, root)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    items = store_by_order(cleaning.dedupe_keep_first(t.order_items), "first_order_items", buckets)
    classes = store_by_order(demand.first_requirement_class(t.requirements), "first_requirement_classes", buckets)
    return demand.enrich_order_history(t.open_orders, items, classes, buckets)


def validate_routes(spark: SparkSession, root: str) -> DataFrame:
    """The day's kept orders that cannot be back-scheduled, with the reason."""
    t, as_of = _ctx(spark, root)
    return demand.validate_routes(scan_snapshot(t.open_orders, as_of), t.order_items, t.site_map, t.route_legs)


def filter_line_orders(spark: SparkSession, root: str) -> DataFrame:
    """Prepared orders of every line."""
    t, as_of = _ctx(spark, root)
    return (lines.filter_line_orders(_prepared(t, as_of), t.line_rules)
            .select("line", "src_row", "mat_number", "delivery_plant", "customer_order_number",
                    "customer_order_position", "special_stock_indicator", "orders_quantity", "dispatch_date"))


def list_due_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order rows of the example line due on or before the due limit."""
    t, as_of = _ctx(spark, root)
    return demand.list_due_orders(lines.filter_line_orders(_prepared(t, as_of), t.line_rules),
                                  EXAMPLE_LINE, DUE_LIMIT)


def horizon_demand(spark: SparkSession, root: str) -> DataFrame:
    """Demand per line and order item, in total and within 3, 5 and 10 working days."""
    t, as_of = _ctx(spark, root)
    return demand.horizon_demand(lines.filter_line_orders(_prepared(t, as_of), t.line_rules), as_of, HORIZONS)


def pool_general_demand(spark: SparkSession, root: str) -> DataFrame:
    """General demand per line, material and delivery plant."""
    t, as_of = _ctx(spark, root)
    return demand.pool_general_demand(lines.filter_line_orders(_prepared(t, as_of), t.line_rules))


def lookup_order_items(spark: SparkSession, root: str) -> DataFrame:
    """All items of the orders in the day's book, first copy winning."""
    t, as_of = _ctx(spark, root)
    return demand.lookup_order_items(scan_snapshot(t.open_orders, as_of), t.order_items)


def lookup_requirement_class(spark: SparkSession, root: str) -> DataFrame:
    """Requirement class of all items of the orders in the day's book."""
    t, as_of = _ctx(spark, root)
    return demand.lookup_requirement_class(scan_snapshot(t.open_orders, as_of), t.requirements)


def assign_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every raw open-order row of every snapshot tagged with its lines."""
    t = PlanningTables(spark, root)
    return lines.assign_lines(t.open_orders, t.line_rules)


def line_rule_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Order rows of every snapshot that two or more lines of one department claim."""
    t = PlanningTables(spark, root)
    return lines.line_rule_overlap(t.open_orders, t.line_rules)


def filter_safety_rows(spark: SparkSession, root: str) -> DataFrame:
    """Safety master rows of every line, without dummy materials."""
    t = PlanningTables(spark, root)
    return (lines.filter_safety_rows(t.safety_stock, t.line_rules)
            .select("line", "src_row", "mat_number", "plant", "safety_stock"))


# --- scheduling -------------------------------------------------------------------

def route_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Days back from a customer date per route and weekday."""
    return schedule.route_offsets(PlanningTables(spark, root).route_legs)


# --- supply -----------------------------------------------------------------------

def prepare_safety_stock(spark: SparkSession, root: str) -> DataFrame:
    """Effective safety stock per line, material and plant."""
    t = PlanningTables(spark, root)
    return supply.prepare_safety_stock(t.safety_stock, t.kanban, t.line_rules)


def add_kanban_safety(spark: SparkSession, root: str) -> DataFrame:
    """Safety rows of kanban departments with kanban quantity added."""
    t = PlanningTables(spark, root)
    return supply.add_kanban_safety(t.safety_stock, t.kanban, t.line_rules)


def kanban_quantity(spark: SparkSession, root: str) -> DataFrame:
    """Containers times capacity per kanban row."""
    return supply.kanban_quantity(PlanningTables(spark, root).kanban)


def prepare_transit(spark: SparkSession, root: str) -> DataFrame:
    """The day's transit split into order-bound and free quantities."""
    t, as_of = _ctx(spark, root)
    return supply.prepare_transit(scan_snapshot(t.transit, as_of), t.po_links)


def prepare_stock(spark: SparkSession, root: str) -> DataFrame:
    """The day's usable stock split into bound and free quantities."""
    t, as_of = _ctx(spark, root)
    return supply.prepare_stock(scan_snapshot(t.stock, as_of), t.line_rules)


def link_transit_orders(spark: SparkSession, root: str) -> DataFrame:
    """The day's transit rows with their linked sales items."""
    t, as_of = _ctx(spark, root)
    return (supply.link_transit_orders(scan_snapshot(t.transit, as_of), t.po_links)
            .select("src_row", "purchase_order_number", "purchase_order_position", "customer_order_number",
                    "customer_order_position", "transit_quantity", "special_stock_indicator"))


def lookup_po_links(spark: SparkSession, root: str) -> DataFrame:
    """Links of purchase orders carrying order-bound transit in the day's snapshot."""
    t, as_of = _ctx(spark, root)
    keys = (scan_snapshot(t.transit, as_of).where(F.col("special_stock_indicator").eqNullSafe("E"))
            .select("purchase_order_number").distinct())
    return cleaning.distinct_po_links(t.po_links.join(keys, "purchase_order_number", "left_semi"))


def sum_general_transit(spark: SparkSession, root: str) -> DataFrame:
    """The day's positive free transit per department, plant and material."""
    t, as_of = _ctx(spark, root)
    return supply.sum_general_transit(scan_snapshot(t.transit, as_of))


def sum_general_stock(spark: SparkSession, root: str) -> DataFrame:
    """Free stock per snapshot, material and plant."""
    return supply.sum_general_stock(PlanningTables(spark, root).stock)


def inspect_material_transit(spark: SparkSession, root: str) -> DataFrame:
    """First 25 linked transit rows of the inspected material."""
    t, as_of = _ctx(spark, root)
    return supply.inspect_material_transit(scan_snapshot(t.transit, as_of), t.po_links, INSPECTED_MATERIAL)


def inspect_free_stock(spark: SparkSession, root: str) -> DataFrame:
    """The day's stock rows without an order number."""
    t, as_of = _ctx(spark, root)
    return supply.inspect_free_stock(scan_snapshot(t.stock, as_of))


# --- netting ----------------------------------------------------------------------

def net_positions(spark: SparkSession, root: str) -> DataFrame:
    """The netted detail table of every line."""
    t, as_of = _ctx(spark, root)
    return daily_run.positions_for(t, as_of, HORIZONS)


def planner_detail_table(spark: SparkSession, root: str) -> DataFrame:
    """The detail table with material descriptions and stock classes."""
    t, as_of = _ctx(spark, root)
    return daily_run.described_positions(t, as_of, HORIZONS)


def plant_kanban_demand(spark: SparkSession, root: str) -> DataFrame:
    """Shortage that kanban cycles absorb, per line and material."""
    t, as_of = _ctx(spark, root)
    return daily_run.kanban_cover(daily_run.positions_for(t, as_of, HORIZONS), t.kanban, t.line_rules)


def line_kpis(spark: SparkSession, root: str) -> DataFrame:
    """KPIs of the example line, computed without writing anything."""
    t, as_of = _ctx(spark, root)
    rules = daily_run.select_lines(t.line_rules, lines=[EXAMPLE_LINE])
    positions = daily_run.positions_for(t, as_of, HORIZONS, rules)
    return netting.line_kpis(positions, rules, as_of, HORIZONS)


def department_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The daily run of all departments: positions and KPI history written, KPI rows returned."""
    t, as_of = _ctx(spark, root)
    out = fresh_folder(spark, "daily-run")
    return daily_run.run_departments(t, as_of, f"{out}/positions", f"{out}/kpi_history", None, HORIZONS)


def department_run_entry(spark: SparkSession, root: str) -> DataFrame:
    """The daily run of the example department alone."""
    t, as_of = _ctx(spark, root)
    out = fresh_folder(spark, "department-run")
    return daily_run.run_departments(t, as_of, f"{out}/positions", f"{out}/kpi_history",
                                     [EXAMPLE_DEPARTMENT], HORIZONS)


def write_positions(spark: SparkSession, root: str) -> DataFrame:
    """Positions of every line written partitioned by department and line, read back."""
    t, as_of = _ctx(spark, root)
    path = f"{fresh_folder(spark, 'positions')}/positions"
    sinks.write_positions(daily_run.positions_for(t, as_of, HORIZONS), path, t.line_rules)
    return sinks.read_positions(spark, path, HORIZONS).select(
        "department", "line", "mat_number", "delivery_plant", "customer_order_number",
        "customer_order_position", "orders_quantity", "to_be_produced_all", "to_be_produced_gr_c")


def append_kpi_history(spark: SparkSession, root: str) -> DataFrame:
    """Two daily runs (the second one twice) appended to a new history, read back whole."""
    t, as_of = _ctx(spark, root)
    out = fresh_folder(spark, "kpi-history")
    next_day = next_snapshot_date(t, as_of)
    for d in (as_of, next_day, next_day):
        daily_run.run_departments(t, d, f"{out}/positions", f"{out}/kpi_history", None, HORIZONS)
    return sinks.read_history(spark, f"{out}/kpi_history", HORIZONS)


def next_snapshot_date(t: PlanningTables, as_of: date) -> date:
    """The first snapshot date of the order book after ``as_of``."""
    row = (t.open_orders.where(F.col("snapshot_date") > F.lit(as_of))
           .agg(F.min("snapshot_date").alias("d")).first())
    if row is None or row["d"] is None:
        raise ValueError(f"no snapshot after {as_of}")
    return row["d"]


def previous_snapshot_date(t: PlanningTables, as_of: date) -> date:
    """The last snapshot date of the order book before ``as_of``."""
    row = t.open_orders.where(F.col("snapshot_date") < F.lit(as_of)).agg(F.max("snapshot_date").alias("d")).first()
    if row is None or row["d"] is None:
        raise ValueError(f"no snapshot before {as_of}")
    return row["d"]


def kpi_history_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The KPI history rebuilt for every snapshot date, oldest first."""
    t = PlanningTables(spark, root)
    out = fresh_folder(spark, "backfill")
    daily_run.backfill_kpi_history(t, f"{out}/kpi_history", f"{out}/positions", f"{out}/backfill_log", HORIZONS)
    return sinks.read_history(spark, f"{out}/kpi_history", HORIZONS)


# --- sources ----------------------------------------------------------------------

def scan_snapshot_stock(spark: SparkSession, root: str) -> DataFrame:
    """The stock rows of the run date, every column, every repeat."""
    t, as_of = _ctx(spark, root)
    return scan_snapshot(t.stock, as_of)


def scan_table_slice(spark: SparkSession, root: str) -> DataFrame:
    """Order numbers and plants of items at plant 4100, rows 101 to 1100 in load order."""
    return table_io.scan_table_slice(PlanningTables(spark, root).order_items,
                                     ["customer_order_number", "delivery_plant"],
                                     F.col("delivery_plant") == SLICE_PLANT, skip=100, limit=1000)


# --- parsing and decoding ---------------------------------------------------------

def parse_dayfirst_dates(spark: SparkSession, root: str) -> DataFrame:
    """Day-first date text of every open-order row as a date."""
    return audits.parse_dayfirst_dates(PlanningTables(spark, root).open_orders)


def parse_locale_quantities(spark: SparkSession, root: str) -> DataFrame:
    """Locale quantity text of every open-order row as an exact decimal."""
    return audits.parse_locale_quantities(PlanningTables(spark, root).open_orders)


def pad_order_keys(spark: SparkSession, root: str) -> DataFrame:
    """Stock order keys normalised to the order table's widths."""
    return (supply.normalise_stock_keys(PlanningTables(spark, root).stock)
            .select("src_row", "customer_order_number", "customer_order_position"))


def decode_records(spark: SparkSession, root: str) -> DataFrame:
    """Raw remote records decoded into order item fields."""
    return records.decode_records(PlanningTables(spark, root).raw_records)


# --- data quality -----------------------------------------------------------------

def duplicate_order_rows(spark: SparkSession, root: str) -> DataFrame:
    """Order items repeated within one daily export."""
    return audits.duplicate_order_rows(PlanningTables(spark, root).open_orders)


def order_item_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Order items loaded more than once from the remote item table."""
    return audits.order_item_conflicts(PlanningTables(spark, root).order_items)


def safety_stock_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Repeated (department, material, plant) rows of the safety master."""
    return audits.safety_stock_conflicts(PlanningTables(spark, root).safety_stock)


def kanban_key_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Kanban rows whose material key would miss the safety master."""
    t = PlanningTables(spark, root)
    return audits.kanban_key_mismatch(t.kanban, t.safety_stock)


def controller_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Rows per planner code and whether site map and line rules know it."""
    t = PlanningTables(spark, root)
    return audits.controller_coverage(t.open_orders, t.site_map, t.line_rules)


def late_export_rows(spark: SparkSession, root: str) -> DataFrame:
    """Open-order rows exported after their snapshot day."""
    return audits.late_export_rows(PlanningTables(spark, root).open_orders)


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily data-quality counts of the open-order export."""
    t = PlanningTables(spark, root)
    return audits.data_quality_report(t.open_orders, t.site_map)


def quarantine_bad_orders(spark: SparkSession, root: str) -> DataFrame:
    """The day's failing order rows with their reasons, written and read back."""
    t, as_of = _ctx(spark, root)
    path = f"{fresh_folder(spark, 'quarantine')}/quarantine"
    bad = audits.quarantine_bad_orders(scan_snapshot(t.open_orders, as_of), t.order_items, t.site_map)
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def transit_link_audit(spark: SparkSession, root: str) -> DataFrame:
    """The day's transit rows whose bound flag and link disagree or that cannot count."""
    t, as_of = _ctx(spark, root)
    return audits.transit_link_audit(scan_snapshot(t.transit, as_of), t.po_links)


def requirement_class_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Order items whose indicator differs between item and requirement tables."""
    t = PlanningTables(spark, root)
    return audits.requirement_class_mismatch(t.order_items, t.requirements)


# --- reports ----------------------------------------------------------------------

def receiver_demand(spark: SparkSession, root: str) -> DataFrame:
    """Open demand per receiving customer with its share."""
    t, as_of = _ctx(spark, root)
    return reports.receiver_demand(_prepared(t, as_of))


def plant_supply_balance(spark: SparkSession, root: str) -> DataFrame:
    """Line demand against free stock and free transit per department, material and plant."""
    t, as_of = _ctx(spark, root)
    inputs = daily_run.netting_inputs(t, as_of)
    return reports.plant_supply_balance(inputs.line_orders, inputs.stock, inputs.transit)


def multi_line_materials(spark: SparkSession, root: str) -> DataFrame:
    """Materials whose demand falls into two or more lines."""
    t, as_of = _ctx(spark, root)
    return reports.multi_line_materials(lines.filter_line_orders(_prepared(t, as_of), t.line_rules))


def orphan_supply(spark: SparkSession, root: str) -> DataFrame:
    """Bound stock and transit that no special position picks up."""
    t, as_of = _ctx(spark, root)
    inputs = daily_run.netting_inputs(t, as_of)
    positions = netting.net_positions(inputs.line_orders, inputs.safety, inputs.transit, inputs.stock,
                                      inputs.line_rules, as_of, HORIZONS)
    return reports.orphan_supply(positions, inputs.stock, inputs.transit)


def idle_free_stock(spark: SparkSession, root: str) -> DataFrame:
    """Free stock and transit that the netting of its department uses nowhere."""
    t, as_of = _ctx(spark, root)
    inputs = daily_run.netting_inputs(t, as_of)
    positions = netting.net_positions(inputs.line_orders, inputs.safety, inputs.transit, inputs.stock,
                                      inputs.line_rules, as_of, HORIZONS)
    return reports.idle_free_stock(positions, inputs.safety, inputs.line_rules, inputs.stock, inputs.transit)


def top_shortage_materials(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest shortages without safety stock of each line."""
    t, as_of = _ctx(spark, root)
    return reports.top_shortage_materials(daily_run.positions_for(t, as_of, HORIZONS))


def overdue_orders(spark: SparkSession, root: str) -> DataFrame:
    """Prepared orders whose dispatch date has passed."""
    t, as_of = _ctx(spark, root)
    return reports.overdue_orders(_prepared(t, as_of), as_of)


def dispatch_load_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Quantity each production site must dispatch per day."""
    t, as_of = _ctx(spark, root)
    return reports.dispatch_load_by_day(_prepared(t, as_of))


def position_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changes of the netted positions between the previous snapshot date and the run date."""
    t, as_of = _ctx(spark, root)
    old = daily_run.positions_for(t, previous_snapshot_date(t, as_of), HORIZONS)
    new = daily_run.positions_for(t, as_of, HORIZONS)
    return reports.position_changes(old, new)


def explain_kpi_changes(spark: SparkSession, root: str) -> DataFrame:
    """Why each line's shortage moved since the previous snapshot, for every snapshot."""
    t = PlanningTables(spark, root)
    dates = daily_run.snapshot_dates(t)
    return reports.explain_kpi_changes(daily_run.positions_by_date(t, dates, ()), t.line_rules, dates)


def refresh_positions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every position, after all snapshots were applied one at a time."""
    t = PlanningTables(spark, root)
    path = fresh_folder(spark, "position-history")
    refresh.refresh_positions(t, path)
    return refresh.position_versions(t, path)


def kpis_by_horizon(spark: SparkSession, root: str) -> DataFrame:
    """Shortage KPI without safety stock for horizons of 1 to 15 working days."""
    t, as_of = _ctx(spark, root)
    horizons = tuple(range(1, 16))
    return reports.kpis_by_horizon(daily_run.positions_for(t, as_of, horizons), t.line_rules, as_of, horizons)


def kpi_trend(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day change of each line's KPIs over the rebuilt history."""
    return reports.kpi_trend(kpi_history_backfill(spark, root))


def approx_distinct_orders(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct orders per snapshot and material."""
    return reports.approx_distinct_orders(PlanningTables(spark, root).open_orders)


def approx_lead_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median and 90th percentile of days until dispatch per site."""
    t, as_of = _ctx(spark, root)
    return reports.approx_lead_time_quantiles(_prepared(t, as_of), as_of)


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Trend forecast of each material's open demand for the next three weekdays."""
    daily = reports.daily_open_demand(PlanningTables(spark, root).open_orders)
    return reports.demand_forecast(daily, steps=3)


# --- use of supply ------------------------------------------------------------------

def peg_supply_to_orders(spark: SparkSession, root: str) -> DataFrame:
    """Which open orders of each line the present supply covers, earliest dispatch first."""
    t, as_of = _ctx(spark, root)
    inputs = daily_run.netting_inputs(t, as_of)
    positions = netting.net_positions(inputs.line_orders, inputs.safety, inputs.transit, inputs.stock,
                                      inputs.line_rules, as_of, HORIZONS)
    return supply_use.peg_supply_to_orders(inputs.line_orders, positions)


def propose_stock_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Spare stock of one plant for another plant's shortage, with the earliest arrival."""
    t, as_of = _ctx(spark, root)
    transit = supply.prepare_transit(scan_snapshot(t.transit, as_of), t.po_links)
    return supply_use.propose_stock_transfers(_prepared(t, as_of), t.safety_stock, scan_snapshot(t.stock, as_of),
                                              transit, t.line_rules, t.route_legs, as_of)


def stock_ageing(spark: SparkSession, root: str) -> DataFrame:
    """Free stock without demand in any snapshot, with its age."""
    t = PlanningTables(spark, root)
    return supply_use.stock_ageing(t.stock, t.open_orders, t.order_items, t.stock_receipts)


def overdue_transit(spark: SparkSession, root: str) -> DataFrame:
    """The day's transit that should have arrived by the timetable."""
    t, as_of = _ctx(spark, root)
    return supply_use.overdue_transit(t.transit, t.route_legs, as_of)


# --- order book history -------------------------------------------------------------

def order_book_changes(spark: SparkSession, root: str) -> DataFrame:
    """New, closed and re-quantified order items between consecutive snapshots."""
    return order_book.order_book_changes(PlanningTables(spark, root).open_orders)


def merge_order_book(spark: SparkSession, root: str) -> DataFrame:
    """The current order book after applying every snapshot in date order."""
    path = f"{fresh_folder(spark, 'order-book')}/book"
    return order_book.merge_order_book(spark, PlanningTables(spark, root).open_orders, path)
