-- The daily extract for every observation day from 2024-07-22 to 2024-09-30, by brute force over days (DuckDB).
WITH t AS (
  SELECT transaction_id, total_txn_value, transaction_date, partition_dt, CASE WHEN regexp_full_match(regexp_replace(card_no, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(card_no, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) END AS k
  FROM txn
  WHERE partition_dt >= DATE '2024-07-15' AND partition_dt <= DATE '2024-09-30'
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
qc AS (
  SELECT *, regexp_replace(replace(raw_mobile, ',', ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS mobile, regexp_replace(replace(raw_name, ',', ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS name FROM q
),
days AS (SELECT CAST(d AS DATE) AS observation_day FROM range(DATE '2024-07-22', DATE '2024-10-01', INTERVAL 1 DAY) r(d)),
w AS (
  SELECT days.observation_day, qc.*,
         row_number() OVER (PARTITION BY days.observation_day, card_no ORDER BY transaction_id, createddateutc, assign_date,
                            partition_dt, mobile NULLS FIRST, name NULLS FIRST, total_txn_value, transaction_date,
                            app_day_diff, raw_mobile NULLS FIRST, raw_name NULLS FIRST) AS rn
  FROM days JOIN qc ON qc.partition_dt <= days.observation_day
)
SELECT observation_day, transaction_id, card_no, total_txn_value, transaction_date, assign_date AS registration_date,
       app_day_diff AS day_diff, mobile, name, strftime(partition_dt, '%Y-%m-%d') AS partition_dt
FROM w WHERE rn = 1 AND partition_dt = observation_day
