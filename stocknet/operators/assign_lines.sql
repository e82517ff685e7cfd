WITH rules AS (SELECT line, department, unnest(controllers) AS ctrl, prefixes FROM line_rules)
SELECT DISTINCT o.src_row, r.line, r.department, o.snapshot_date
FROM open_orders o JOIN rules r ON o.mrp_controller = r.ctrl
WHERE len(list_filter(r.prefixes, lambda x: starts_with(o.mat_description, x))) > 0
