-- Registered cards per first registration day and how many reached each campaign stage up to 2024-08-10 (DuckDB).
WITH t AS (
  SELECT transaction_id, total_txn_value, transaction_date, partition_dt, CASE WHEN regexp_full_match(regexp_replace(card_no, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(card_no, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) END AS k
  FROM txn
  WHERE partition_dt >= DATE '2024-07-15' AND partition_dt <= DATE '2024-08-10'
    AND regexp_replace(tx_type_code, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') IN ('0', '4')
    AND total_txn_value >= 30
    AND transaction_date >= TIMESTAMPTZ '2024-07-22 00:00:00+00'
),
a AS (
  SELECT blcard AS k, createddateutc FROM app_member
  WHERE createddateutc >= TIMESTAMPTZ '2024-07-22 00:00:00+00'
),
c AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(card_no, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(card_no, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) END AS k, assign_date, mobile, mobile_original, first_name FROM card
),
q AS (
  SELECT t.transaction_id, t.k AS card_no, t.total_txn_value, t.transaction_date, t.partition_dt,
         c.assign_date, a.createddateutc,
         CAST(date_diff('day', CAST(timezone('UTC', a.createddateutc) AS DATE), CAST(timezone('UTC', t.transaction_date) AS DATE)) AS INTEGER) AS app_day_diff,
         CAST(date_diff('day', c.assign_date, CAST(timezone('UTC', t.transaction_date) AS DATE)) AS INTEGER) AS reg_day_diff,
         COALESCE(c.mobile, c.mobile_original) AS raw_mobile, c.first_name AS raw_name
  FROM t
  JOIN a ON a.k = t.k
  JOIN c ON c.k = t.k
  WHERE date_diff('day', CAST(timezone('UTC', a.createddateutc) AS DATE), CAST(timezone('UTC', t.transaction_date) AS DATE)) BETWEEN -2 AND 30
    AND date_diff('day', c.assign_date, CAST(timezone('UTC', t.transaction_date) AS DATE)) BETWEEN -2 AND 30
),
cards AS (SELECT k, min(assign_date) AS reg_day FROM c WHERE k IS NOT NULL GROUP BY k)
SELECT reg_day AS registration_day, count(*) AS registered,
       count(*) FILTER (WHERE k IN (SELECT k FROM a)) AS installed,
       count(*) FILTER (WHERE k IN (SELECT k FROM t)) AS purchased,
       count(*) FILTER (WHERE k IN (SELECT card_no FROM q)) AS qualified
FROM cards GROUP BY reg_day
