"""Every job returns the columns that its readers rely on, by name, order and type."""

from __future__ import annotations

import re

import pytest

from stocknet import jobs

COLUMNS = {
    "add_kanban_safety": (
        "src_row bigint, mat_number string, plant string, safety_stock decimal(18,3), "
        "kanban_quantity decimal(18,3), effective_safety decimal(18,3)"
    ),
    "approx_distinct_orders": (
        "snapshot_date date, mat_number string, n_orders_estimate double"
    ),
    "approx_lead_time_quantiles": (
        "production_site string, p50 double, p90 double"
    ),
    "assign_lines": (
        "src_row bigint, line string, department string, snapshot_date date"
    ),
    "controller_coverage": (
        "mrp_controller string, n_rows bigint, mapped boolean, n_lines bigint"
    ),
    "data_quality_report": (
        "snapshot_date date, n_rows bigint, n_repeats bigint, n_bad_quantity bigint, n_bad_date bigint, "
        "n_unknown_controller bigint, n_missing_description bigint, n_late bigint"
    ),
    "decode_records": (
        "src_row bigint, source_table string, customer_order_number string, "
        "customer_order_position string, delivery_plant string, special_stock_indicator string"
    ),
    "dedupe_keep_first": (
        "src_row bigint, customer_order_number string, customer_order_position string, "
        "delivery_plant string, special_stock_indicator string"
    ),
    "dispatch_load_by_day": (
        "production_site string, dispatch_date date, orders_quantity decimal(18,3), n_rows bigint"
    ),
    "distinct_po_links": (
        "purchase_order_number string, purchase_order_position string, customer_order_number string, "
        "customer_order_position string"
    ),
    "duplicate_order_rows": (
        "snapshot_date date, customer_order_number string, customer_order_position string, n_rows bigint, "
        "n_quantities bigint, exact boolean"
    ),
    "enrich_order_history": (
        "snapshot_date date, src_row bigint, customer_order_number string, customer_order_position string, "
        "delivery_plant string, special_stock_indicator string, requirement_class string"
    ),
    "enrich_orders": (
        "src_row bigint, customer_order_number string, customer_order_position string, "
        "delivery_plant string, special_stock_indicator string"
    ),
    "filter_line_orders": (
        "line string, src_row bigint, mat_number string, delivery_plant string, "
        "customer_order_number string, customer_order_position string, special_stock_indicator string, "
        "orders_quantity decimal(18,3), dispatch_date date"
    ),
    "filter_safety_rows": (
        "line string, src_row bigint, mat_number string, plant string, safety_stock double"
    ),
    "first_safety_stock": (
        "department string, mat_number string, plant string, mat_description string, safety_stock double, "
        "n_rows bigint"
    ),
    "horizon_demand": (
        "line string, mat_number string, delivery_plant string, customer_order_number string, "
        "customer_order_position string, orders_quantity decimal(18,3), "
        "orders_quantity_3_days decimal(18,3), orders_quantity_5_days decimal(18,3), "
        "orders_quantity_10_days decimal(18,3)"
    ),
    "inspect_free_stock": (
        "src_row bigint, mat_number string, stock_quantity double, delivery_plant string, "
        "storage_location string"
    ),
    "inspect_material_transit": (
        "rank int, src_row bigint, plant string, transit_quantity double, special_stock_indicator string, "
        "purchase_order_number string, customer_order_number string, customer_order_position string"
    ),
    "kanban_key_mismatch": (
        "src_row bigint, mat_number string, repaired string, matches_master boolean"
    ),
    "kanban_quantity": (
        "src_row bigint, mat_number string, kanban_quantity double"
    ),
    "kpis_by_horizon": (
        "line string, h int, cutoff date, orders_level_gr_c_h bigint"
    ),
    "late_export_rows": (
        "src_row bigint, snapshot_date date, exported_at timestamp, days_late int"
    ),
    "line_kpis": (
        "run_date date, department string, line string, orders_level_all bigint, orders_level_gr_c bigint, "
        "orders_level_gr_c_3 bigint, orders_level_gr_c_5 bigint, orders_level_gr_c_10 bigint"
    ),
    "link_transit_orders": (
        "src_row bigint, purchase_order_number string, purchase_order_position string, "
        "customer_order_number string, customer_order_position string, transit_quantity double, "
        "special_stock_indicator string"
    ),
    "list_due_orders": (
        "src_row bigint, mat_number string, customer_order_number string, customer_order_position string, "
        "orders_quantity decimal(18,3)"
    ),
    "lookup_order_items": (
        "src_row bigint, customer_order_number string, customer_order_position string, "
        "delivery_plant string, special_stock_indicator string"
    ),
    "lookup_po_links": (
        "purchase_order_number string, purchase_order_position string, customer_order_number string, "
        "customer_order_position string"
    ),
    "lookup_requirement_class": (
        "src_row bigint, customer_order_number string, customer_order_position string, "
        "special_stock_indicator string"
    ),
    "multi_line_materials": (
        "mat_number string, n_lines bigint, lines array<string>"
    ),
    "net_positions": (
        "department string, line string, mat_number string, delivery_plant string, "
        "customer_order_number string, customer_order_position string, orders_quantity decimal(18,3), "
        "orders_quantity_3_days decimal(18,3), orders_quantity_5_days decimal(18,3), "
        "orders_quantity_10_days decimal(18,3), safety_stock decimal(18,3), "
        "transit_quantity decimal(18,3), stock_quantity decimal(18,3), to_be_produced_all decimal(18,3), "
        "to_be_produced_gr_c decimal(18,3), to_be_produced_gr_c_3_days decimal(18,3), "
        "to_be_produced_gr_c_5_days decimal(18,3), to_be_produced_gr_c_10_days decimal(18,3)"
    ),
    "order_book_changes": (
        "snapshot_date date, customer_order_number string, customer_order_position string, change string, "
        "old_quantity decimal(18,3), new_quantity decimal(18,3)"
    ),
    "order_item_conflicts": (
        "customer_order_number string, customer_order_position string, n_rows bigint, first_plant string, "
        "last_plant string, first_indicator string, last_indicator string, conflict boolean"
    ),
    "orphan_supply": (
        "department string, source string, mat_number string, customer_order_number string, "
        "customer_order_position string, quantity decimal(18,3)"
    ),
    "overdue_orders": (
        "src_row bigint, customer_order_number string, customer_order_position string, mat_number string, "
        "dispatch_date date, days_overdue int"
    ),
    "overdue_transit": (
        "src_row bigint, department string, purchase_order_number string, purchase_order_position string, "
        "mat_number string, supplying_plant string, plant string, transit_quantity double, first_seen date, "
        "expected_arrival date, days_overdue int"
    ),
    "peg_supply_to_orders": (
        "line string, src_row bigint, mat_number string, delivery_plant string, customer_order_number string, "
        "customer_order_position string, dispatch_date date, orders_quantity decimal(18,3), "
        "short_quantity decimal(18,3)"
    ),
    "propose_stock_transfers": (
        "mat_number string, from_plant string, to_plant string, spare_quantity decimal(18,3), "
        "short_quantity decimal(18,3), transfer_quantity decimal(18,3), arrival_date date"
    ),
    "stock_ageing": (
        "mat_number string, delivery_plant string, stock_quantity decimal(18,3), last_receipt date, age_days int"
    ),
    "pad_order_keys": (
        "src_row bigint, customer_order_number string, customer_order_position string"
    ),
    "parse_dayfirst_dates": (
        "src_row bigint, dispatch_date_original string, dispatch_date date"
    ),
    "parse_locale_quantities": (
        "src_row bigint, orders_quantity string, orders_quantity_value decimal(18,3)"
    ),
    "planner_detail_table": (
        "department string, line string, mat_number string, mat_description string, delivery_plant string, "
        "customer_order_number string, customer_order_position string, special_stock_indicator string, "
        "orders_quantity decimal(18,3), orders_quantity_3_days decimal(18,3), "
        "orders_quantity_5_days decimal(18,3), orders_quantity_10_days decimal(18,3), "
        "safety_stock decimal(18,3), transit_quantity decimal(18,3), stock_quantity decimal(18,3), "
        "to_be_produced_all decimal(18,3), to_be_produced_gr_c decimal(18,3), "
        "to_be_produced_gr_c_3_days decimal(18,3), to_be_produced_gr_c_5_days decimal(18,3), "
        "to_be_produced_gr_c_10_days decimal(18,3)"
    ),
    "plant_kanban_demand": (
        "line string, mat_number string, kanban_plant string, orders_quantity decimal(18,3), "
        "to_be_produced_gr_c decimal(18,3), kanban_quantity decimal(18,3), kanban_covered decimal(18,3), "
        "still_short decimal(18,3), share_of_line double"
    ),
    "plant_supply_balance": (
        "department string, mat_number string, plant string, demand decimal(18,3), "
        "free_stock decimal(18,3), free_transit decimal(18,3), net decimal(18,3)"
    ),
    "pool_general_demand": (
        "line string, mat_number string, delivery_plant string, orders_quantity decimal(18,3), "
        "n_orders bigint, mat_description string"
    ),
    "prepare_orders": (
        "src_row bigint, receiver string, mat_number string, mat_description string, "
        "customer_order_number string, customer_order_position string, mrp_controller string, "
        "production_site string, delivery_plant string, special_stock_indicator string, "
        "orders_quantity decimal(18,3), dispatch_date date"
    ),
    "prepare_safety_stock": (
        "line string, mat_number string, plant string, mat_description string, safety_stock decimal(18,3)"
    ),
    "prepare_stock": (
        "department string, mat_number string, delivery_plant string, customer_order_number string, "
        "customer_order_position string, stock_quantity decimal(18,3)"
    ),
    "prepare_transit": (
        "department string, mat_number string, plant string, customer_order_number string, "
        "customer_order_position string, transit_quantity decimal(18,3)"
    ),
    "quarantine_bad_orders": (
        "src_row bigint, customer_order_number string, customer_order_position string, "
        "reasons array<string>"
    ),
    "receiver_demand": (
        "receiver string, orders_quantity decimal(18,3), n_orders bigint, share double"
    ),
    "requirement_class_mismatch": (
        "customer_order_number string, customer_order_position string, item_indicator string, "
        "requirement_indicator string"
    ),
    "route_offsets": (
        "origin string, destination string, weekday int, days_back int"
    ),
    "safety_stock_conflicts": (
        "department string, mat_number string, plant string, n_rows bigint, n_values bigint, "
        "first_is_null boolean"
    ),
    "scan_table_slice": (
        "src_row bigint, customer_order_number string, delivery_plant string"
    ),
    "sum_general_stock": (
        "snapshot_date date, mat_number string, delivery_plant string, stock_quantity decimal(18,3)"
    ),
    "sum_general_transit": (
        "department string, plant string, mat_number string, transit_quantity decimal(18,3), "
        "n_rows bigint"
    ),
    "top_shortage_materials": (
        "line string, rank int, mat_number string, delivery_plant string, customer_order_number string, "
        "to_be_produced_gr_c decimal(18,3)"
    ),
    "transit_link_audit": (
        "src_row bigint, issue string, purchase_order_number string, purchase_order_position string"
    ),
    "validate_routes": (
        "src_row bigint, production_site string, delivery_plant string, reason string"
    ),
}


@pytest.mark.parametrize("name", sorted(COLUMNS))
def test_job_returns_its_columns(spark, data_dir, name):
    found = getattr(jobs, name)(spark, str(data_dir / "sf0.001")).dtypes
    wanted = [tuple(x.rsplit(" ", 1)) for x in re.split(r", (?![^(<]*[)>])", COLUMNS[name])]
    assert found == [(column, kind.replace("long", "bigint")) for column, kind in wanted]
