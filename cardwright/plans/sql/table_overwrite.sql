-- Contact rows of 2024-08-10, the table contents after the overwrite (DuckDB).
SELECT * FROM contact WHERE snapshot_date = DATE '2024-08-10'
