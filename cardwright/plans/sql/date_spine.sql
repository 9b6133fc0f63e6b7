-- Every day from the first to the last landing day of txn (DuckDB).
SELECT CAST(r.d AS DATE) AS day
FROM (SELECT min(partition_dt) AS lo, max(partition_dt) AS hi FROM txn) b,
     range(b.lo, b.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)
