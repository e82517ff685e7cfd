"""Reference SQL (DuckDB dialect) stating what several queries return.

Each statement lives in a ``.sql`` file beside the module that computes the
same result with Spark, and reads the planning tables registered as views
under their own names. Tests run both and compare; the SQL is written a
different way where possible (calendar days are enumerated instead of using
the weekday formulas, first copies use window ranks instead of ``min_by``).
Parameters are substituted as text: ``{as_of}`` is the run date, and
``{prepared}``, ``{line_orders}`` and ``{positions}`` stand for the prepared
orders, line orders and netted positions statements.
"""

from __future__ import annotations

from datetime import date
from importlib import resources

# Query name -> package holding its reference SQL file.
_LOCATIONS = {
    "prepare_orders": "operators", "filter_line_orders": "operators", "horizon_demand": "operators",
    "net_positions": "operators", "department_kpis": "operators", "dedupe_keep_first": "operators",
    "distinct_po_links": "operators", "first_safety_stock": "operators", "sum_general_transit": "operators",
    "sum_general_stock": "operators", "pad_order_keys": "operators", "kanban_quantity": "operators",
    "route_offsets": "operators", "enrich_orders": "operators", "lookup_order_items": "operators",
    "lookup_requirement_class": "operators", "lookup_po_links": "operators", "link_transit_orders": "operators",
    "inspect_free_stock": "operators", "inspect_material_transit": "operators", "assign_lines": "operators",
    "filter_safety_rows": "operators", "prepare_transit": "operators", "prepare_stock": "operators",
    "pool_general_demand": "operators", "list_due_orders": "operators", "validate_routes": "operators",
    "parse_dayfirst_dates": "plans", "parse_locale_quantities": "plans", "late_export_rows": "plans",
    "duplicate_order_rows": "plans", "order_item_conflicts": "plans", "safety_stock_conflicts": "plans",
    "kanban_key_mismatch": "plans", "controller_coverage": "plans", "requirement_class_mismatch": "plans",
    "transit_link_audit": "plans", "overdue_orders": "plans", "dispatch_load_by_day": "plans",
    "receiver_demand": "plans", "multi_line_materials": "plans", "order_book_changes": "plans",
    "data_quality_report": "plans", "top_shortage_materials": "plans", "orphan_supply": "plans",
    "idle_free_stock": "plans", "overdue_transit": "plans", "stock_ageing": "plans",
    "line_rule_overlap": "operators", "enrich_order_history": "operators", "scan_snapshot": "sources", "scan_table_slice": "sources", "decode_records": "sources",
}

# Columns of the line-order statement that the Spark query returns.
_LINE_ORDER_COLUMNS = ("line, src_row, mat_number, delivery_plant, customer_order_number, customer_order_position, "
                       "special_stock_indicator, orders_quantity, dispatch_date")
_POSITION_COLUMNS = ("department, line, mat_number, delivery_plant, customer_order_number, customer_order_position, "
                     "orders_quantity, orders_quantity_3_days, orders_quantity_5_days, orders_quantity_10_days, "
                     "safety_stock, transit_quantity, stock_quantity, to_be_produced_all, to_be_produced_gr_c, "
                     "to_be_produced_gr_c_3_days, to_be_produced_gr_c_5_days, to_be_produced_gr_c_10_days")


def _text(name: str) -> str:
    return resources.files(f"stocknet.{_LOCATIONS[name]}").joinpath(f"{name}.sql").read_text(encoding="utf-8")


def statement(name: str, as_of: date) -> str:
    """The reference SQL of one query for run date ``as_of``."""
    prepared = _text("prepare_orders").replace("{as_of}", as_of.isoformat())
    line_orders = _text("filter_line_orders").replace("{prepared}", prepared)
    positions = _text("net_positions").replace("{line_orders}", line_orders).replace("{as_of}", as_of.isoformat())
    sql = _text(name)
    sql = (sql.replace("{positions}", positions).replace("{line_orders}", line_orders)
              .replace("{prepared}", prepared).replace("{as_of}", as_of.isoformat()))
    if name == "filter_line_orders":
        sql = f"SELECT {_LINE_ORDER_COLUMNS} FROM ({sql})"
    if name == "net_positions":
        sql = f"SELECT {_POSITION_COLUMNS} FROM ({sql})"
    return sql


def oracle_statements(as_of: date = date(2026, 3, 9)) -> dict[str, str]:
    """Reference SQL of every query that has one, for the standard run date."""
    out = {name: statement(name, as_of) for name in _LOCATIONS}
    out["line_kpis"] = f"SELECT * FROM ({out['department_kpis']}) WHERE line = 'PR_1'"
    return out
