WITH lo AS ({line_orders})
SELECT mat_number, count(DISTINCT line) AS n_lines, list_sort(list(DISTINCT line)) AS lines
FROM lo GROUP BY mat_number HAVING count(DISTINCT line) >= 2
