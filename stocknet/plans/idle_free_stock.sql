-- Free stock at (department, material, plant) without a general position, and free transit
-- without a general position that has a safety row.
WITH positions AS ({positions}),
pools AS (SELECT DISTINCT department, mat_number, delivery_plant AS plant FROM positions
          WHERE customer_order_position IS NULL),
rules AS (SELECT line, department, unnest(controllers) AS ctrl, prefixes FROM line_rules),
safety_pools AS (SELECT DISTINCT r.department, s.mat_number, s.plant
                 FROM safety_stock s JOIN rules r ON s.department = r.department AND s.mrp_controller = r.ctrl
                 WHERE len(list_filter(r.prefixes, lambda x: starts_with(s.mat_description, x))) > 0
                   AND NOT coalesce(starts_with(s.mat_number, '99'), false)
                   AND s.mat_number IS NOT NULL AND s.plant IS NOT NULL),
locs AS (SELECT DISTINCT department, unnest(storage_locations) AS loc FROM line_rules),
fs AS (SELECT l.department, 'stock' AS source, s.mat_number, s.delivery_plant AS plant,
              CAST(coalesce(sum(CAST(s.stock_quantity AS DECIMAL(18,3))), 0) AS DECIMAL(18,3)) AS quantity
       FROM stock s JOIN locs l ON s.storage_location = l.loc
       WHERE s.snapshot_date = DATE '{as_of}' AND s.mat_number IS NOT NULL
         AND (s.customer_order_number IS NULL OR trim(s.customer_order_number, ' ') = '')
       GROUP BY l.department, s.mat_number, s.delivery_plant),
tr AS (SELECT * FROM transit WHERE snapshot_date = DATE '{as_of}' AND transit_quantity > 0
         AND mat_number IS NOT NULL AND plant IS NOT NULL
         AND department IN (SELECT department FROM line_rules)),
ft AS (SELECT t.department, 'transit' AS source, t.mat_number, t.plant,
              CAST(sum(CAST(t.transit_quantity AS DECIMAL(18,3))) AS DECIMAL(18,3)) AS quantity
       FROM tr t WHERE NOT (coalesce(t.special_stock_indicator, '') = 'E' AND EXISTS (SELECT 1 FROM po_links l
             WHERE l.purchase_order_number = t.purchase_order_number
               AND l.purchase_order_position = t.purchase_order_position))
       GROUP BY t.department, t.mat_number, t.plant),
idle_stock AS (SELECT * FROM fs WHERE NOT EXISTS (SELECT 1 FROM pools p WHERE p.department = fs.department
                 AND p.mat_number = fs.mat_number AND p.plant IS NOT DISTINCT FROM fs.plant)),
idle_transit AS (SELECT * FROM ft WHERE NOT EXISTS (SELECT 1 FROM safety_pools p WHERE p.department = ft.department
                   AND p.mat_number = ft.mat_number AND p.plant = ft.plant))
SELECT * FROM (SELECT * FROM idle_stock UNION ALL SELECT * FROM idle_transit) WHERE quantity <> 0
