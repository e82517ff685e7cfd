SELECT src_row, snapshot_date, exported_at, CAST(CAST(timezone('UTC', exported_at) AS DATE) - snapshot_date AS INTEGER) AS days_late
FROM open_orders WHERE CAST(timezone('UTC', exported_at) AS DATE) > snapshot_date
