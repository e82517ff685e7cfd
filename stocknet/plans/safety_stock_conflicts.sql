SELECT department, mat_number, plant, count(*) AS n_rows, count(DISTINCT safety_stock) AS n_values,
       arg_min_null(safety_stock, src_row) IS NULL AS first_is_null
FROM safety_stock WHERE mat_number IS NOT NULL AND plant IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
