WITH p AS ({prepared}),
g AS (SELECT receiver, CAST(sum(coalesce(orders_quantity, 0)) AS DECIMAL(18,3)) AS orders_quantity,
             count(DISTINCT customer_order_number) AS n_orders
      FROM p WHERE receiver IS NOT NULL GROUP BY ALL)
SELECT receiver, orders_quantity, n_orders,
       CAST(orders_quantity AS DOUBLE) / CAST((SELECT sum(orders_quantity) FROM g) AS DOUBLE) AS share
FROM g
