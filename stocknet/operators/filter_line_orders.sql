-- Prepared orders of each line: exact controller and a literal description prefix.
WITH prepared AS ({prepared}),
rules AS (SELECT line, department, unnest(controllers) AS ctrl, prefixes FROM line_rules)
SELECT DISTINCT r.line, r.department, p.src_row, p.mat_number, p.mat_description, p.delivery_plant,
       p.customer_order_number, p.customer_order_position, p.special_stock_indicator, p.orders_quantity,
       p.dispatch_date
FROM prepared p JOIN rules r ON p.mrp_controller = r.ctrl
WHERE len(list_filter(r.prefixes, lambda x: starts_with(p.mat_description, x))) > 0
