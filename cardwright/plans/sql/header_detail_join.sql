-- Distinct issuing headers of 2024-08-10 with their lines; headers without lines kept once (DuckDB).
WITH hd AS (
  SELECT DISTINCT * FROM txn WHERE partition_dt = DATE '2024-08-10' AND regexp_replace(tx_type_code, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') IN ('0', '4')
)
SELECT hd.*, d.product_code, d.group_code, d.qty, d.value, d.std_pts, d.bonus_pts
FROM hd LEFT JOIN txn_detail d ON d.transaction_id = hd.transaction_id
