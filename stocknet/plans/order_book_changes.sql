-- Each snapshot's item quantities against the previous snapshot present.
WITH q AS (SELECT snapshot_date, customer_order_number, customer_order_position,
                  CAST(sum(coalesce(CASE WHEN regexp_full_match(replace(replace(trim(orders_quantity, ' '), '.', ''), ',', '.'), '-?[0-9]+([.][0-9]{1,3})?') THEN TRY_CAST(replace(replace(trim(orders_quantity, ' '), '.', ''), ',', '.') AS DECIMAL(18,3)) END, 0)) AS DECIMAL(18,3)) AS quantity
           FROM open_orders GROUP BY ALL),
d AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev
      FROM (SELECT DISTINCT snapshot_date FROM open_orders)),
n AS (SELECT q.* FROM q JOIN d USING (snapshot_date) WHERE d.prev IS NOT NULL),
o AS (SELECT q.*, d.snapshot_date AS target FROM q JOIN d ON d.prev = q.snapshot_date),
j AS (SELECT coalesce(n.snapshot_date, o.target) AS snapshot_date,
             coalesce(n.customer_order_number, o.customer_order_number) AS customer_order_number,
             coalesce(n.customer_order_position, o.customer_order_position) AS customer_order_position,
             CASE WHEN o.quantity IS NULL THEN 'new' WHEN n.quantity IS NULL THEN 'closed'
                  WHEN o.quantity <> n.quantity THEN 'changed' END AS change,
             o.quantity AS old_quantity, n.quantity AS new_quantity
      FROM n FULL JOIN o ON n.snapshot_date = o.target AND n.customer_order_number = o.customer_order_number
       AND n.customer_order_position = o.customer_order_position)
SELECT * FROM j WHERE change IS NOT NULL
