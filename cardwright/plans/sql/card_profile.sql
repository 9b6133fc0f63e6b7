-- One row per card registered up to 2024-08-10 with app account, identity and purchases (DuckDB).
WITH identity AS (
WITH c0 AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(card_no, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(card_no, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) END AS card_no, regexp_replace(email, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS email, regexp_replace(mobile, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS mobile
  FROM contact WHERE snapshot_date = DATE '2024-08-10' AND (email IS NOT NULL OR mobile IS NOT NULL)
),
c1 AS (
  SELECT card_no, email, mobile, COALESCE(email, mobile) AS user_id,
         CASE WHEN email IS NOT NULL THEN 'email' ELSE 'mobile' END AS user_type FROM c0
),
contacts AS (
  SELECT card_no, email, mobile, user_id, user_type FROM (
    SELECT *, row_number() OVER (PARTITION BY card_no ORDER BY user_id DESC NULLS LAST, user_type DESC NULLS LAST,
                                                           email DESC NULLS LAST, mobile DESC NULLS LAST) AS rn
    FROM c1) WHERE rn = 1
)
SELECT card_no, user_id, user_type FROM contacts
), registered AS (
  SELECT TRY_CAST(regexp_replace(card_no, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) AS card_no, min(assign_date) AS registered_on FROM card WHERE assign_date <= DATE '2024-08-10' GROUP BY 1
), app AS (
  SELECT blcard AS card_no, min(createddateutc) AS app_since FROM app_member WHERE createddateutc < TIMESTAMPTZ '2024-08-11 00:00:00+00' GROUP BY 1
), purchases AS (
  SELECT TRY_CAST(regexp_replace(card_no, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) AS card_no, count(DISTINCT transaction_id) AS transactions, sum(coalesce(total_txn_value, 0)) AS amount,
         sum(coalesce(std_points_value, 0)) AS standard_points, sum(coalesce(bonus_points_value, 0)) AS bonus_points,
         min(transaction_date) AS first_purchase_at, max(transaction_date) AS last_purchase_at
  FROM (SELECT DISTINCT * EXCLUDE (partition_dt) FROM txn WHERE partition_dt <= DATE '2024-08-10' AND regexp_replace(tx_type_code, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') IN ('0', '4'))
  GROUP BY 1
)
SELECT r.card_no, registered_on, app_since, coalesce(user_id, '') AS user_id, coalesce(user_type, '') AS user_type,
       coalesce(transactions, 0) AS transactions, coalesce(amount, 0) AS amount, coalesce(standard_points, 0) AS standard_points,
       coalesce(bonus_points, 0) AS bonus_points, first_purchase_at, last_purchase_at
FROM registered r LEFT JOIN app USING (card_no) LEFT JOIN identity USING (card_no) LEFT JOIN purchases USING (card_no)
