SELECT src_row, dispatch_date_original, CASE WHEN regexp_full_match(trim(dispatch_date_original, ' '), '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}') THEN CAST(try_strptime(trim(dispatch_date_original, ' '), '%d.%m.%Y') AS DATE) END AS dispatch_date FROM open_orders
