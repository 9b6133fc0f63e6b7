-- Transactions landed on 2024-08-10, as written and read back from quoted CSV (DuckDB).
SELECT * FROM txn WHERE partition_dt = DATE '2024-08-10'
