SELECT src_row, mat_number, stock_quantity, delivery_plant, storage_location FROM stock
WHERE snapshot_date = DATE '{as_of}' AND coalesce(trim(customer_order_number, ' '), '') = ''
