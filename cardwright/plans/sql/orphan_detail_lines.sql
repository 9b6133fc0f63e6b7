-- Line transaction ids with no header on any day (DuckDB).
SELECT d.transaction_id, count(*) AS lines
FROM txn_detail d
WHERE NOT EXISTS (SELECT 1 FROM txn t WHERE t.transaction_id = d.transaction_id)
GROUP BY d.transaction_id
