-- Distinct issuing txn rows of 2024-08-10 with 410000000000 <= id < 410000100000 (DuckDB).
SELECT DISTINCT * FROM txn
WHERE partition_dt = DATE '2024-08-10' AND regexp_replace(tx_type_code, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') IN ('0', '4')
  AND transaction_id >= 410000000000 AND transaction_id < 410000100000
