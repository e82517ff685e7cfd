SELECT * FROM stock WHERE snapshot_date = DATE '{as_of}'
