-- Each terminal of 2024-08-10 with its site, top ancestor, depth, status and partner name (DuckDB).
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
),
anc AS (
  SELECT start AS participant_id, CASE WHEN status = 'cycle' THEN NULL ELSE cur END AS root_id,
         CASE WHEN status = 'cycle' THEN NULL ELSE CAST(depth AS INTEGER) END AS depth, status
  FROM walk WHERE status IS NOT NULL
),
terms AS (
  SELECT regexp_replace(terminal_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS terminal_id, min(participant_id) AS site_id
  FROM terminal WHERE snapshot_date = DATE '2024-08-10' GROUP BY 1
),
names AS (
  SELECT participant_id, max(regexp_replace(description, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS name FROM participant
  WHERE snapshot_date = DATE '2024-08-10' GROUP BY 1
)
SELECT terms.terminal_id, terms.site_id, anc.root_id, anc.depth, COALESCE(anc.status, 'missing') AS status,
       CASE WHEN anc.status = 'ok' THEN names.name END AS partner_name
FROM terms
LEFT JOIN anc ON anc.participant_id = terms.site_id
LEFT JOIN names ON names.participant_id = anc.root_id
