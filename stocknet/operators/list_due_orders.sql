WITH lo AS ({line_orders})
SELECT src_row, mat_number, customer_order_number, customer_order_position, orders_quantity
FROM lo WHERE line = 'PR_1' AND dispatch_date <= DATE '2026-03-23'
