-- Strip outer white space of each field (regexp, not trim: any white space counts).
WITH p AS (SELECT src_row, source_table, string_split(record, '§') AS f FROM raw_records)
SELECT src_row, source_table,
       coalesce(regexp_replace(f[1], '^\s+|\s+$', '', 'g'), '') AS customer_order_number,
       coalesce(regexp_replace(f[2], '^\s+|\s+$', '', 'g'), '') AS customer_order_position,
       coalesce(regexp_replace(f[3], '^\s+|\s+$', '', 'g'), '') AS delivery_plant,
       coalesce(regexp_replace(f[4], '^\s+|\s+$', '', 'g'), '') AS special_stock_indicator
FROM p
