WITH rules AS (SELECT line, department, unnest(controllers) AS ctrl, prefixes FROM line_rules)
SELECT DISTINCT r.line, s.src_row, s.mat_number, s.plant, s.safety_stock
FROM safety_stock s JOIN rules r ON s.mrp_controller = r.ctrl AND s.department = r.department
WHERE len(list_filter(r.prefixes, lambda x: starts_with(s.mat_description, x))) > 0
  AND NOT coalesce(starts_with(s.mat_number, '99'), false)
