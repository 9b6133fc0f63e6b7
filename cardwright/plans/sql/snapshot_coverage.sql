-- Snapshot rows per table and business day, zero-filled (DuckDB).
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-07-01', DATE '2024-10-01', INTERVAL 1 DAY) r(d)),
names AS (SELECT * FROM (VALUES ('participant'), ('terminal'), ('outlet'), ('group_ref'), ('contact')) v(table_name)),
counts AS (
  SELECT 'participant' AS table_name, snapshot_date AS day, count(*) AS c FROM participant GROUP BY 2
  UNION ALL SELECT 'terminal', snapshot_date, count(*) FROM terminal GROUP BY 2
  UNION ALL SELECT 'outlet', snapshot_date, count(*) FROM outlet GROUP BY 2
  UNION ALL SELECT 'group_ref', snapshot_date, count(*) FROM group_ref GROUP BY 2
  UNION ALL SELECT 'contact', snapshot_date, count(*) FROM contact GROUP BY 2
)
SELECT names.table_name, days.day, CAST(COALESCE(counts.c, 0) AS BIGINT) AS row_count
FROM names, days LEFT JOIN counts ON counts.table_name = names.table_name AND counts.day = days.day
