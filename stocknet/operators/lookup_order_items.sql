WITH items AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_order_number, customer_order_position ORDER BY src_row) AS rn
        FROM order_items) WHERE rn = 1)
SELECT src_row, customer_order_number, customer_order_position, delivery_plant, special_stock_indicator
FROM items WHERE customer_order_number IN (SELECT customer_order_number FROM open_orders WHERE snapshot_date = DATE '{as_of}')
