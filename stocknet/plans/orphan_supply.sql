WITH positions AS ({positions}),
special AS (SELECT DISTINCT department, mat_number, customer_order_number, customer_order_position FROM positions
            WHERE customer_order_position IS NOT NULL),
tr AS (SELECT * FROM transit WHERE snapshot_date = DATE '{as_of}' AND transit_quantity > 0
         AND mat_number IS NOT NULL AND plant IS NOT NULL),
links AS (SELECT DISTINCT * FROM po_links),
bt AS (SELECT t.department, 'transit' AS source, t.mat_number, l.customer_order_number, l.customer_order_position,
              CAST(t.transit_quantity AS DECIMAL(18,3)) AS quantity
       FROM tr t JOIN links l USING (purchase_order_number, purchase_order_position) WHERE t.special_stock_indicator = 'E'),
locs AS (SELECT DISTINCT department, unnest(storage_locations) AS loc FROM line_rules),
bs AS (SELECT l.department, 'stock' AS source, s.mat_number, CASE WHEN trim(s.customer_order_number, ' ') = '' OR s.customer_order_number IS NULL THEN NULL WHEN length(s.customer_order_number) < 10 THEN lpad(s.customer_order_number, 10, '0') ELSE s.customer_order_number END AS customer_order_number,
              CASE WHEN trim(s.customer_order_position, ' ') = '' OR s.customer_order_position IS NULL THEN NULL WHEN length(s.customer_order_position) < 6 THEN lpad(s.customer_order_position, 6, '0') ELSE s.customer_order_position END AS customer_order_position, CAST(s.stock_quantity AS DECIMAL(18,3)) AS quantity
       FROM stock s JOIN locs l ON s.storage_location = l.loc
       WHERE s.snapshot_date = DATE '{as_of}' AND s.mat_number IS NOT NULL),
b AS (SELECT * FROM bt UNION ALL SELECT * FROM bs WHERE customer_order_number IS NOT NULL)
SELECT department, source, mat_number, customer_order_number, customer_order_position,
       CAST(coalesce(sum(quantity), 0) AS DECIMAL(18,3)) AS quantity
FROM b WHERE NOT EXISTS (SELECT 1 FROM special s WHERE s.department = b.department AND s.mat_number = b.mat_number
      AND s.customer_order_number = b.customer_order_number AND s.customer_order_position IS NOT DISTINCT FROM b.customer_order_position)
GROUP BY ALL
