-- Cards whose feed identity changed between consecutive usable contact snapshots (DuckDB).
WITH c0 AS (
  SELECT snapshot_date, CASE WHEN regexp_full_match(regexp_replace(card_no, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(card_no, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) END AS card_no, regexp_replace(email, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS email, regexp_replace(mobile, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS mobile
  FROM contact WHERE email IS NOT NULL OR mobile IS NOT NULL
),
c1 AS (
  SELECT snapshot_date, card_no, email, mobile, COALESCE(email, mobile) AS user_id,
         CASE WHEN email IS NOT NULL THEN 'email' ELSE 'mobile' END AS user_type FROM c0
),
best AS (
  SELECT snapshot_date, card_no, user_id, user_type FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_date, card_no ORDER BY user_id DESC NULLS LAST,
                                 user_type DESC NULLS LAST, email DESC NULLS LAST, mobile DESC NULLS LAST) AS rn
    FROM c1) WHERE rn = 1
),
l AS (
  SELECT *, lag(snapshot_date) OVER (PARTITION BY card_no ORDER BY snapshot_date) AS prev_snapshot_date,
         lag(user_id) OVER (PARTITION BY card_no ORDER BY snapshot_date) AS prev_user_id,
         lag(user_type) OVER (PARTITION BY card_no ORDER BY snapshot_date) AS prev_user_type
  FROM best
)
SELECT card_no, prev_snapshot_date, snapshot_date, prev_user_id, prev_user_type, user_id, user_type
FROM l
WHERE prev_snapshot_date IS NOT NULL
  AND (user_id IS DISTINCT FROM prev_user_id OR user_type IS DISTINCT FROM prev_user_type)
