SELECT snapshot_date, customer_order_number, customer_order_position, count(*) AS n_rows,
       count(DISTINCT coalesce(orders_quantity, chr(0) || 'null')) AS n_quantities,
       count(DISTINCT (receiver, mat_number, mat_description, mrp_controller, orders_quantity, dispatch_date_original)) = 1 AS exact
FROM open_orders GROUP BY ALL HAVING count(*) >= 2
