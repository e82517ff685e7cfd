-- Order rows matched by at least two lines of the same department.
WITH rules AS (SELECT line, department, unnest(controllers) AS ctrl, prefixes FROM line_rules),
tagged AS (SELECT DISTINCT o.src_row, o.snapshot_date, r.department, r.line
           FROM open_orders o JOIN rules r ON o.mrp_controller = r.ctrl
           WHERE len(list_filter(r.prefixes, lambda x: starts_with(o.mat_description, x))) > 0)
SELECT src_row, snapshot_date, department, count(*) AS n_lines, list_sort(list(line)) AS lines
FROM tagged GROUP BY src_row, snapshot_date, department HAVING count(*) >= 2
