SELECT snapshot_date, mat_number, delivery_plant,
       CAST(coalesce(sum(CAST(stock_quantity AS DECIMAL(18,3))), 0) AS DECIMAL(18,3)) AS stock_quantity
FROM stock
WHERE coalesce(trim(customer_order_number, ' '), '') = '' AND mat_number IS NOT NULL AND delivery_plant IS NOT NULL
GROUP BY ALL
