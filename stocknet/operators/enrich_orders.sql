WITH items AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_order_number, customer_order_position ORDER BY src_row) AS rn
        FROM order_items) WHERE rn = 1)
SELECT o.src_row, o.customer_order_number, o.customer_order_position, i.delivery_plant, i.special_stock_indicator
FROM open_orders o LEFT JOIN items i USING (customer_order_number, customer_order_position)
WHERE o.snapshot_date = DATE '{as_of}'
