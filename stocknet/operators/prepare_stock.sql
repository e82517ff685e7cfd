WITH locs AS (SELECT DISTINCT department, unnest(storage_locations) AS loc FROM line_rules),
st AS (SELECT l.department, s.mat_number, s.delivery_plant, CAST(s.stock_quantity AS DECIMAL(18,3)) AS qty,
              CASE WHEN trim(s.customer_order_number, ' ') = '' OR s.customer_order_number IS NULL THEN NULL WHEN length(s.customer_order_number) < 10 THEN lpad(s.customer_order_number, 10, '0') ELSE s.customer_order_number END AS ord, CASE WHEN trim(s.customer_order_position, ' ') = '' OR s.customer_order_position IS NULL THEN NULL WHEN length(s.customer_order_position) < 6 THEN lpad(s.customer_order_position, 6, '0') ELSE s.customer_order_position END AS pos
       FROM stock s JOIN locs l ON s.storage_location = l.loc
       WHERE s.snapshot_date = DATE '{as_of}' AND s.mat_number IS NOT NULL)
SELECT department, mat_number, NULL AS delivery_plant, ord AS customer_order_number, pos AS customer_order_position,
       CAST(coalesce(sum(qty), 0) AS DECIMAL(18,3)) AS stock_quantity FROM st WHERE ord IS NOT NULL GROUP BY department, mat_number, ord, pos
UNION ALL
SELECT department, mat_number, delivery_plant, NULL, NULL, CAST(coalesce(sum(qty), 0) AS DECIMAL(18,3))
FROM st WHERE ord IS NULL GROUP BY department, mat_number, delivery_plant
