SELECT src_row, customer_order_number, delivery_plant FROM order_items
WHERE delivery_plant = '4100' ORDER BY src_row LIMIT 1000 OFFSET 100
