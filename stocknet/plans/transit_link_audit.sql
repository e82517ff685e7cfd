WITH t AS (SELECT t.*, EXISTS (SELECT 1 FROM po_links l WHERE l.purchase_order_number = t.purchase_order_number
                  AND l.purchase_order_position = t.purchase_order_position) AS linked
           FROM transit t WHERE snapshot_date = DATE '{as_of}')
SELECT src_row, 'e_without_link' AS issue, purchase_order_number, purchase_order_position FROM t
 WHERE special_stock_indicator = 'E' AND NOT linked
UNION ALL
SELECT src_row, 'link_without_e', purchase_order_number, purchase_order_position FROM t
 WHERE coalesce(special_stock_indicator, '') <> 'E' AND linked
UNION ALL
SELECT src_row, 'non_positive', purchase_order_number, purchase_order_position FROM t
 WHERE coalesce(transit_quantity, 0) <= 0
