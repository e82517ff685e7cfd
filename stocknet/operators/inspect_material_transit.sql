WITH links AS (SELECT DISTINCT * FROM po_links),
r AS (SELECT t.src_row, t.plant, t.transit_quantity, t.special_stock_indicator, t.purchase_order_number,
             l.customer_order_number, l.customer_order_position
      FROM transit t LEFT JOIN links l USING (purchase_order_number, purchase_order_position)
      WHERE t.snapshot_date = DATE '{as_of}' AND t.mat_number = '3000000000')
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY src_row, customer_order_number NULLS LAST,
                      customer_order_position NULLS LAST) AS INTEGER) AS rank, * FROM r) WHERE rank <= 25
