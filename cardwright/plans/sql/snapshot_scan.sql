-- The participant snapshot of 2024-08-10 (DuckDB).
SELECT * FROM participant WHERE snapshot_date = DATE '2024-08-10'
