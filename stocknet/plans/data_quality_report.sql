WITH r AS (SELECT *, count(*) OVER (PARTITION BY snapshot_date, receiver, mat_number, mat_description,
                  customer_order_number, customer_order_position, mrp_controller, orders_quantity,
                  dispatch_date_original ORDER BY src_row ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k
           FROM open_orders)
SELECT snapshot_date, count(*) AS n_rows, count(*) FILTER (WHERE k > 1) AS n_repeats,
       count(*) FILTER (WHERE CASE WHEN regexp_full_match(replace(replace(trim(orders_quantity, ' '), '.', ''), ',', '.'), '-?[0-9]+([.][0-9]{1,3})?') THEN TRY_CAST(replace(replace(trim(orders_quantity, ' '), '.', ''), ',', '.') AS DECIMAL(18,3)) END IS NULL) AS n_bad_quantity,
       count(*) FILTER (WHERE CASE WHEN regexp_full_match(trim(dispatch_date_original, ' '), '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}') THEN CAST(try_strptime(trim(dispatch_date_original, ' '), '%d.%m.%Y') AS DATE) END IS NULL) AS n_bad_date,
       count(*) FILTER (WHERE mrp_controller IS NULL OR mrp_controller NOT IN (SELECT mrp_controller FROM site_map)) AS n_unknown_controller,
       count(*) FILTER (WHERE coalesce(trim(mat_description, ' '), '') = '') AS n_missing_description,
       count(*) FILTER (WHERE CAST(timezone('UTC', exported_at) AS DATE) > snapshot_date) AS n_late
FROM r GROUP BY snapshot_date
