WITH latest AS (SELECT max(snapshot_date) AS day, count(DISTINCT snapshot_date) AS n FROM stock),
free AS (
    SELECT mat_number, delivery_plant, snapshot_date, sum(coalesce(stock_quantity, 0)::DECIMAL(18,3)) AS quantity
    FROM stock WHERE trim(coalesce(customer_order_number, '')) = '' AND mat_number IS NOT NULL AND delivery_plant IS NOT NULL
    GROUP BY ALL
), items AS (
    SELECT * FROM order_items
    QUALIFY row_number() OVER (PARTITION BY customer_order_number, customer_order_position ORDER BY src_row) = 1
)
SELECT f.mat_number, f.delivery_plant, f.quantity::DECIMAL(18,3) AS stock_quantity, max(r.posted_on) AS last_receipt,
       (latest.day - max(r.posted_on))::INTEGER AS age_days
FROM free f JOIN latest ON f.snapshot_date = latest.day
LEFT JOIN stock_receipts r ON r.mat_number = f.mat_number AND r.delivery_plant = f.delivery_plant
     AND r.receipt_quantity > 0 AND r.posted_on <= latest.day
WHERE (SELECT count(*) FROM free g WHERE g.mat_number = f.mat_number AND g.delivery_plant = f.delivery_plant
       AND g.quantity > 0) = latest.n
  AND NOT EXISTS (SELECT 1 FROM open_orders o JOIN items i USING (customer_order_number, customer_order_position)
                  WHERE o.mat_number = f.mat_number AND i.delivery_plant = f.delivery_plant)
GROUP BY f.mat_number, f.delivery_plant, f.quantity, latest.day
