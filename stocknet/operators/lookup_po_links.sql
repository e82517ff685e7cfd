SELECT DISTINCT purchase_order_number, purchase_order_position, customer_order_number, customer_order_position
FROM po_links WHERE purchase_order_number IN (
    SELECT purchase_order_number FROM transit WHERE snapshot_date = DATE '{as_of}' AND special_stock_indicator = 'E')
