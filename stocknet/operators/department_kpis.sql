-- KPIs of every line: shortage columns summed, truncated once; lines without positions report zeros.
WITH positions AS ({positions})
SELECT DATE '{as_of}' AS run_date, r.department, r.line,
       CAST(trunc(coalesce(sum(p.to_be_produced_all), 0)) AS BIGINT) AS orders_level_all,
       CAST(trunc(coalesce(sum(p.to_be_produced_gr_c), 0)) AS BIGINT) AS orders_level_gr_c,
       CAST(trunc(coalesce(sum(p.to_be_produced_gr_c_3_days), 0)) AS BIGINT) AS orders_level_gr_c_3,
       CAST(trunc(coalesce(sum(p.to_be_produced_gr_c_5_days), 0)) AS BIGINT) AS orders_level_gr_c_5,
       CAST(trunc(coalesce(sum(p.to_be_produced_gr_c_10_days), 0)) AS BIGINT) AS orders_level_gr_c_10
FROM line_rules r LEFT JOIN positions p ON p.line = r.line
GROUP BY r.department, r.line
