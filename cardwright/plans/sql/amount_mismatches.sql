-- Issuing transactions whose amount is missing or differs from the total of their lines (DuckDB).
WITH hd AS (
  SELECT DISTINCT partition_dt, transaction_id, total_txn_value FROM txn
  WHERE regexp_replace(tx_type_code, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') IN ('0', '4')
),
txt AS (
  SELECT transaction_id, regexp_replace(value, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS v FROM txn_detail
),
ln AS (
  SELECT transaction_id, count(*) AS lines,
         sum(CASE WHEN regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN COALESCE(TRY_CAST(v AS DOUBLE), 0) ELSE 0 END) AS lines_amount
  FROM txt GROUP BY transaction_id
)
SELECT hd.partition_dt, hd.transaction_id, hd.total_txn_value AS amount, ln.lines_amount, ln.lines
FROM hd JOIN ln USING (transaction_id)
WHERE hd.total_txn_value IS NULL OR abs(hd.total_txn_value - ln.lines_amount) > 0.005
