-- Lowest-src_row row per order item.
SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_order_number, customer_order_position ORDER BY src_row) AS rn
        FROM order_items) WHERE rn = 1
