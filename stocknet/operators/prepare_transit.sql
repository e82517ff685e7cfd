WITH tr AS (SELECT * FROM transit WHERE snapshot_date = DATE '{as_of}' AND transit_quantity > 0
              AND mat_number IS NOT NULL AND plant IS NOT NULL),
links AS (SELECT DISTINCT * FROM po_links)
SELECT t.department, t.mat_number, t.plant, l.customer_order_number, l.customer_order_position,
       CAST(sum(CAST(t.transit_quantity AS DECIMAL(18,3))) AS DECIMAL(18,3)) AS transit_quantity
FROM tr t JOIN links l USING (purchase_order_number, purchase_order_position)
WHERE t.special_stock_indicator = 'E' GROUP BY ALL
UNION ALL
SELECT t.department, t.mat_number, t.plant, NULL, NULL,
       CAST(sum(CAST(t.transit_quantity AS DECIMAL(18,3))) AS DECIMAL(18,3))
FROM tr t WHERE NOT (coalesce(t.special_stock_indicator, '') = 'E' AND EXISTS (SELECT 1 FROM links l
      WHERE l.purchase_order_number = t.purchase_order_number AND l.purchase_order_position = t.purchase_order_position))
GROUP BY ALL
