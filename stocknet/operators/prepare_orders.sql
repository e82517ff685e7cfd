-- Prepared open orders of the run date: first order item copy, site by controller,
-- dispatch date found by enumerating candidate departure days of every leg.
WITH items AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_order_number, customer_order_position ORDER BY src_row) AS rn
        FROM order_items) WHERE rn = 1
), base AS (
    SELECT o.src_row, o.receiver, o.mat_number, o.mat_description, o.customer_order_number,
           o.customer_order_position, o.mrp_controller, s.production_site, i.delivery_plant,
           CASE WHEN coalesce(trim(i.special_stock_indicator, ' '), '') = '' THEN 'general_stock'
                ELSE i.special_stock_indicator END AS special_stock_indicator,
           CASE WHEN regexp_full_match(replace(replace(trim(o.orders_quantity, ' '), '.', ''), ',', '.'), '-?[0-9]+([.][0-9]{1,3})?') THEN TRY_CAST(replace(replace(trim(o.orders_quantity, ' '), '.', ''), ',', '.') AS DECIMAL(18,3)) END AS orders_quantity,
           CASE WHEN regexp_full_match(trim(o.dispatch_date_original, ' '), '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}') THEN CAST(try_strptime(trim(o.dispatch_date_original, ' '), '%d.%m.%Y') AS DATE) END AS customer_date
    FROM open_orders o
    LEFT JOIN items i USING (customer_order_number, customer_order_position)
    LEFT JOIN site_map s ON s.mrp_controller = o.mrp_controller
    WHERE o.snapshot_date = DATE '{as_of}' AND s.production_site IS NOT NULL
      AND trim(i.delivery_plant, ' ') <> '' AND trim(o.mat_number, ' ') <> ''
)
SELECT b.* EXCLUDE (customer_date),
       CASE WHEN b.production_site = b.delivery_plant THEN b.customer_date
            ELSE (SELECT max(c.dep) FROM (SELECT CAST(b.customer_date - CAST(k AS INTEGER) AS DATE) AS dep FROM range(1, 15) r(k)) c
                  JOIN route_legs l ON l.origin = b.production_site AND l.destination = b.delivery_plant
                   AND isodow(c.dep) - 1 = l.ship_day
                   AND c.dep + (CASE WHEN (l.arrival_day - l.ship_day + 7) % 7 = 0 THEN 7
                                     ELSE (l.arrival_day - l.ship_day + 7) % 7 END) <= b.customer_date)
       END AS dispatch_date
FROM base b
