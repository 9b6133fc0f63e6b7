-- Newest feed day with a 0.csv marker, else 2024-07-02, and the marker count (DuckDB).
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
)
SELECT COALESCE(max(day), DATE '2024-07-02') AS latest_day, count(day) AS markers FROM d
