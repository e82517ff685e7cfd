SELECT src_row, customer_order_number, customer_order_position, special_stock_indicator FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_order_number, customer_order_position ORDER BY src_row) AS rn
    FROM requirements
    WHERE customer_order_number IN (SELECT customer_order_number FROM open_orders WHERE snapshot_date = DATE '{as_of}'))
WHERE rn = 1
