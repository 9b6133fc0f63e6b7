-- Days after the newest finished feed day through 2024-09-30 (DuckDB).
WITH m AS (
  SELECT substr(path, length('txn_feed/type=issue/') + 1) AS rel FROM feed_objects
  WHERE starts_with(path, 'txn_feed/type=issue/') AND ends_with(path, '/0.csv')
),
d AS (
  SELECT TRY_CAST(printf('%04d-%02d-%02d',
           TRY_CAST(NULLIF(regexp_extract(rel, '(^|/)year=([0-9]{1,9})(/|$)', 2), '') AS INTEGER),
           TRY_CAST(NULLIF(regexp_extract(rel, '(^|/)month=([0-9]{1,9})(/|$)', 2), '') AS INTEGER),
           TRY_CAST(NULLIF(regexp_extract(rel, '(^|/)day=([0-9]{1,9})(/|$)', 2), '') AS INTEGER)) AS DATE) AS day
  FROM m
  WHERE regexp_extract(rel, '(^|/)year=([0-9]{1,9})(/|$)', 2) <> ''
    AND regexp_extract(rel, '(^|/)month=([0-9]{1,9})(/|$)', 2) <> ''
    AND regexp_extract(rel, '(^|/)day=([0-9]{1,9})(/|$)', 2) <> ''
),
l AS (SELECT COALESCE(max(day), DATE '2024-07-02') AS latest_day FROM d)
SELECT CAST(r.d AS DATE) AS day
FROM l, range(DATE '2024-07-02', DATE '2024-10-01', INTERVAL 1 DAY) r(d)
WHERE CAST(r.d AS DATE) > l.latest_day AND CAST(r.d AS DATE) <= DATE '2024-09-30'
