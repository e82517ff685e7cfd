SELECT department, plant, mat_number, CAST(sum(CAST(transit_quantity AS DECIMAL(18,3))) AS DECIMAL(18,3)) AS transit_quantity,
       count(*) AS n_rows
FROM transit
WHERE snapshot_date = DATE '{as_of}' AND transit_quantity > 0 AND coalesce(special_stock_indicator, '') <> 'E'
  AND department IS NOT NULL AND plant IS NOT NULL AND mat_number IS NOT NULL
GROUP BY ALL
