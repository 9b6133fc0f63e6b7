-- Per-day feed reconciliation counts for 2024-07-01 to 2024-09-30 (DuckDB).
WITH hd AS (
  SELECT DISTINCT * FROM txn
  WHERE partition_dt BETWEEN DATE '2024-07-01' AND DATE '2024-09-30' AND regexp_replace(tx_type_code, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') IN ('0', '4')
),
nl AS (SELECT transaction_id, count(*) AS n FROM txn_detail GROUP BY 1),
per AS (SELECT hd.partition_dt AS day, COALESCE(nl.n, 0) AS n FROM hd LEFT JOIN nl USING (transaction_id))
SELECT day, count(*) AS headers, count(*) AS records, CAST(sum(n) AS BIGINT) AS lines,
       CAST(sum(CASE WHEN n = 0 THEN 1 ELSE n END) AS BIGINT) AS products,
       CAST(sum(CASE WHEN n = 0 THEN 1 ELSE 0 END) AS BIGINT) AS empty_headers
FROM per GROUP BY day
