WITH p AS ({prepared})
SELECT src_row, customer_order_number, customer_order_position, mat_number, dispatch_date,
       CAST(DATE '{as_of}' - dispatch_date AS INTEGER) AS days_overdue
FROM p WHERE dispatch_date < DATE '{as_of}'
