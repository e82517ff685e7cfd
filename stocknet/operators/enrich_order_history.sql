WITH items AS (SELECT * FROM order_items
        QUALIFY row_number() OVER (PARTITION BY customer_order_number, customer_order_position ORDER BY src_row) = 1),
    classes AS (SELECT * FROM requirements
        QUALIFY row_number() OVER (PARTITION BY customer_order_number, customer_order_position ORDER BY src_row) = 1)
SELECT o.snapshot_date, o.src_row, o.customer_order_number, o.customer_order_position, i.delivery_plant,
       i.special_stock_indicator, c.special_stock_indicator AS requirement_class
FROM open_orders o
LEFT JOIN items i ON i.customer_order_number = o.customer_order_number AND i.customer_order_position = o.customer_order_position
LEFT JOIN classes c ON c.customer_order_number = o.customer_order_number AND c.customer_order_position = o.customer_order_position
