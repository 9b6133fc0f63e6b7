-- All transaction lines, as written to Parquet and read back (DuckDB).
SELECT * FROM txn_detail
