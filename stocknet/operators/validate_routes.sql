WITH items AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_order_number, customer_order_position ORDER BY src_row) AS rn
        FROM order_items) WHERE rn = 1),
b AS (SELECT o.src_row, s.production_site, i.delivery_plant, CASE WHEN regexp_full_match(trim(o.dispatch_date_original, ' '), '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}') THEN CAST(try_strptime(trim(o.dispatch_date_original, ' '), '%d.%m.%Y') AS DATE) END AS customer_date
      FROM open_orders o LEFT JOIN items i USING (customer_order_number, customer_order_position)
      LEFT JOIN site_map s ON s.mrp_controller = o.mrp_controller
      WHERE o.snapshot_date = DATE '{as_of}' AND s.production_site IS NOT NULL
        AND trim(i.delivery_plant, ' ') <> '' AND trim(o.mat_number, ' ') <> '')
SELECT src_row, production_site, delivery_plant,
       CASE WHEN NOT EXISTS (SELECT 1 FROM route_legs l WHERE l.origin = production_site AND l.destination = delivery_plant)
            THEN 'no_route' ELSE 'no_date' END AS reason
FROM b WHERE production_site <> delivery_plant
  AND (customer_date IS NULL OR NOT EXISTS (SELECT 1 FROM route_legs l WHERE l.origin = production_site AND l.destination = delivery_plant))
