WITH lo AS ({line_orders})
SELECT line, mat_number, delivery_plant, CAST(sum(coalesce(orders_quantity, 0)) AS DECIMAL(18,3)) AS orders_quantity,
       count(DISTINCT (customer_order_number, customer_order_position)) AS n_orders,
       arg_min(mat_description, src_row) AS mat_description
FROM lo WHERE special_stock_indicator = 'general_stock' GROUP BY ALL
