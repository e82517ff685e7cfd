SELECT DISTINCT purchase_order_number, purchase_order_position, customer_order_number, customer_order_position FROM po_links
