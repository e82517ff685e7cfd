WITH links AS (SELECT DISTINCT * FROM po_links)
SELECT t.src_row, t.purchase_order_number, t.purchase_order_position, l.customer_order_number,
       l.customer_order_position, t.transit_quantity, t.special_stock_indicator
FROM transit t LEFT JOIN links l USING (purchase_order_number, purchase_order_position)
WHERE t.snapshot_date = DATE '{as_of}'
