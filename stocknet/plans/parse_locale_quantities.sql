SELECT src_row, orders_quantity, CASE WHEN regexp_full_match(replace(replace(trim(orders_quantity, ' '), '.', ''), ',', '.'), '-?[0-9]+([.][0-9]{1,3})?') THEN TRY_CAST(replace(replace(trim(orders_quantity, ' '), '.', ''), ',', '.') AS DECIMAL(18,3)) END AS orders_quantity_value FROM open_orders
