SELECT customer_order_number, customer_order_position, count(*) AS n_rows,
       arg_min_null(delivery_plant, src_row) AS first_plant, arg_max_null(delivery_plant, src_row) AS last_plant,
       arg_min_null(special_stock_indicator, src_row) AS first_indicator,
       arg_max_null(special_stock_indicator, src_row) AS last_indicator,
       count(DISTINCT (delivery_plant, special_stock_indicator)) > 1 AS conflict
FROM order_items GROUP BY ALL HAVING count(*) >= 2
