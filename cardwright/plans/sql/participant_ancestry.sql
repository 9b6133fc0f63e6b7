-- Top ancestor, depth and status of every participant of 2024-08-10, by a recursive walk (DuckDB).
WITH RECURSIVE n AS (
  SELECT participant_id AS id, min(parent_id) AS parent FROM participant
  WHERE snapshot_date = DATE '2024-08-10' GROUP BY participant_id
),
walk(start, cur, depth, path, status) AS (
  SELECT id, id, 0, [id],
         CASE WHEN parent IS NULL THEN 'ok' WHEN parent NOT IN (SELECT id FROM n) THEN 'broken' END
  FROM n
  UNION ALL
  SELECT w.start, n.id, w.depth + 1, list_append(w.path, n.id),
         CASE WHEN list_contains(w.path, n.id) THEN 'cycle'
              WHEN n.parent IS NULL THEN 'ok'
              WHEN n.parent NOT IN (SELECT id FROM n) THEN 'broken' END
  FROM walk w JOIN n cur ON cur.id = w.cur JOIN n ON n.id = cur.parent
  WHERE w.status IS NULL
)
SELECT start AS participant_id,
       CASE WHEN status = 'cycle' THEN NULL ELSE cur END AS root_id,
       CASE WHEN status = 'cycle' THEN NULL ELSE CAST(depth AS INTEGER) END AS depth,
       status
FROM walk WHERE status IS NOT NULL
