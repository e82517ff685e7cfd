SELECT src_row, CASE WHEN trim(customer_order_number, ' ') = '' OR customer_order_number IS NULL THEN NULL WHEN length(customer_order_number) < 10 THEN lpad(customer_order_number, 10, '0') ELSE customer_order_number END AS customer_order_number, CASE WHEN trim(customer_order_position, ' ') = '' OR customer_order_position IS NULL THEN NULL WHEN length(customer_order_position) < 6 THEN lpad(customer_order_position, 6, '0') ELSE customer_order_position END AS customer_order_position FROM stock
