-- Transactions landed after their purchase day (DuckDB).
SELECT transaction_id, min(transaction_date) AS transaction_date, partition_dt,
       CAST(date_diff('day', CAST(timezone('UTC', min(transaction_date)) AS DATE), partition_dt) AS INTEGER) AS delay_days
FROM txn
WHERE partition_dt > CAST(timezone('UTC', transaction_date) AS DATE)
GROUP BY transaction_id, partition_dt
