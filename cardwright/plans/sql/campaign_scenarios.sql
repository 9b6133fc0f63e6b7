-- Cards with a first-purchase reward, and the amounts of their first purchases, under other campaign terms up to 2024-09-30 (DuckDB).
WITH t AS (
  SELECT transaction_id, total_txn_value, CAST(timezone('UTC', transaction_date) AS DATE) AS day,
         TRY_CAST(regexp_replace(card_no, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) AS k
  FROM txn
  WHERE partition_dt BETWEEN DATE '2024-07-15' AND DATE '2024-09-30' AND total_txn_value >= 10
    AND regexp_replace(tx_type_code, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') IN ('0', '4')
    AND transaction_date >= TIMESTAMPTZ '2024-07-22 00:00:00+00'
),
a AS (
  SELECT DISTINCT blcard AS k, CAST(timezone('UTC', createddateutc) AS DATE) AS installed FROM app_member
  WHERE createddateutc >= TIMESTAMPTZ '2024-07-22 00:00:00+00'
),
c AS (
  SELECT DISTINCT TRY_CAST(regexp_replace(card_no, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) AS k, assign_date FROM card
),
q AS (
  SELECT t.k, t.transaction_id, t.total_txn_value,
         greatest(date_diff('day', a.installed, t.day), date_diff('day', c.assign_date, t.day)) AS days
  FROM t JOIN a ON a.k = t.k JOIN c ON c.k = t.k
  WHERE date_diff('day', a.installed, t.day) >= -2 AND date_diff('day', c.assign_date, t.day) >= -2
),
terms AS (
  SELECT CAST(m AS DOUBLE) AS minimum_amount, CAST(e AS INTEGER) AS window_end
  FROM (VALUES (10), (20), (30), (50), (100)) AS x(m), (VALUES (7), (14), (30), (60)) AS y(e)
),
w AS (
  SELECT minimum_amount, window_end, total_txn_value,
         row_number() OVER (PARTITION BY minimum_amount, window_end, k ORDER BY transaction_id, total_txn_value DESC) AS rn
  FROM terms JOIN q ON q.total_txn_value >= minimum_amount AND q.days <= window_end
)
SELECT minimum_amount, window_end, count(w.rn) AS cards, COALESCE(sum(w.total_txn_value), 0) AS amount
FROM terms LEFT JOIN (SELECT * FROM w WHERE rn = 1) w USING (minimum_amount, window_end)
GROUP BY minimum_amount, window_end
