WITH i AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_order_number, customer_order_position ORDER BY src_row) AS rn
        FROM order_items) WHERE rn = 1),
r AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY customer_order_number, customer_order_position ORDER BY src_row) AS rn FROM requirements) WHERE rn = 1),
j AS (SELECT i.customer_order_number, i.customer_order_position,
             CASE WHEN coalesce(trim(i.special_stock_indicator, ' '), '') = '' THEN 'general_stock' ELSE i.special_stock_indicator END AS item_indicator,
             CASE WHEN coalesce(trim(r.special_stock_indicator, ' '), '') = '' THEN 'general_stock' ELSE r.special_stock_indicator END AS requirement_indicator
      FROM i JOIN r USING (customer_order_number, customer_order_position))
SELECT * FROM j WHERE item_indicator <> requirement_indicator
