SELECT o.mrp_controller, count(*) AS n_rows,
       coalesce(bool_or(s.mrp_controller IS NOT NULL), false) AS mapped,
       CAST(coalesce(max(c.n), 0) AS BIGINT) AS n_lines
FROM open_orders o
LEFT JOIN (SELECT DISTINCT mrp_controller FROM site_map) s ON s.mrp_controller = o.mrp_controller
LEFT JOIN (SELECT ctrl, count(DISTINCT line) AS n FROM (SELECT line, unnest(controllers) AS ctrl FROM line_rules) GROUP BY ctrl) c
  ON c.ctrl = o.mrp_controller
GROUP BY o.mrp_controller
