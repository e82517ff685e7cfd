WITH p AS ({prepared})
SELECT production_site, dispatch_date, CAST(sum(coalesce(orders_quantity, 0)) AS DECIMAL(18,3)) AS orders_quantity,
       count(*) AS n_rows
FROM p WHERE dispatch_date IS NOT NULL GROUP BY ALL
