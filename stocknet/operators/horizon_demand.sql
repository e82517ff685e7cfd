-- Demand per line and order item, in total and up to each working-day cutoff.
WITH lo AS ({line_orders}),
days AS (SELECT CAST(DATE '{as_of}' + CAST(k AS INTEGER) AS DATE) AS d,
                row_number() OVER (ORDER BY k) AS n
         FROM range(1, 40) r(k) WHERE isodow(CAST(DATE '{as_of}' + CAST(k AS INTEGER) AS DATE)) <= 5),
cut AS (SELECT max(d) FILTER (WHERE n = 3) AS c3, max(d) FILTER (WHERE n = 5) AS c5,
               max(d) FILTER (WHERE n = 10) AS c10 FROM days)
SELECT line, mat_number, delivery_plant, customer_order_number, customer_order_position,
       CAST(sum(coalesce(orders_quantity, 0)) AS DECIMAL(18,3)) AS orders_quantity,
       CAST(sum(CASE WHEN dispatch_date <= c3 THEN coalesce(orders_quantity, 0) ELSE 0 END) AS DECIMAL(18,3)) AS orders_quantity_3_days,
       CAST(sum(CASE WHEN dispatch_date <= c5 THEN coalesce(orders_quantity, 0) ELSE 0 END) AS DECIMAL(18,3)) AS orders_quantity_5_days,
       CAST(sum(CASE WHEN dispatch_date <= c10 THEN coalesce(orders_quantity, 0) ELSE 0 END) AS DECIMAL(18,3)) AS orders_quantity_10_days
FROM lo, cut
GROUP BY line, mat_number, delivery_plant, customer_order_number, customer_order_position
