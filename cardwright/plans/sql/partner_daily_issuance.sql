-- Feed records, amounts and points per landing day and partner, each day with its own snapshots (DuckDB).
WITH h AS (
  SELECT DISTINCT p.snapshot_date AS day, regexp_replace(p.description, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS participant_name, o.participant_id AS outlet_id,
         regexp_replace(t.terminal_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS terminal_id
  FROM participant p
  JOIN participant o ON o.parent_id = p.participant_id AND o.snapshot_date = p.snapshot_date
  JOIN participant s ON s.parent_id = o.participant_id AND s.snapshot_date = p.snapshot_date
  JOIN terminal t ON t.participant_id = s.participant_id AND t.snapshot_date = p.snapshot_date
  WHERE regexp_replace(t.terminal_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') NOT IN ('TSTPOS01', 'TSTPOS02', 'TSTPOS03', 'TSTPOS04', 'TSTPOS05',
                                  'TSTPOS06', 'TSTPOS07', 'TSTPOS08', 'TSTPOS09', 'TSTPOS10')
),
o AS (SELECT DISTINCT snapshot_date AS day, outletid, latitude, longitude FROM outlet),
locs AS (
  SELECT DISTINCT o.day, h.participant_name, o.latitude, o.longitude, h.terminal_id
  FROM o LEFT JOIN h ON h.outlet_id = o.outletid AND h.day = o.day
),
best AS (
  SELECT day, terminal_id, participant_name FROM (
    SELECT *, row_number() OVER (PARTITION BY day, terminal_id ORDER BY participant_name DESC NULLS LAST,
                                 latitude DESC NULLS LAST, longitude DESC NULLS LAST) AS rn
    FROM locs WHERE terminal_id IS NOT NULL) WHERE rn = 1
),
hd AS (
  SELECT DISTINCT * FROM txn
  WHERE partition_dt BETWEEN DATE '2024-07-01' AND DATE '2024-09-30' AND regexp_replace(tx_type_code, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') IN ('0', '4')
)
SELECT hd.partition_dt AS day, COALESCE(best.participant_name, '') AS partner, count(*) AS records,
       sum(hd.total_txn_value) AS amount, sum(COALESCE(hd.std_points_value, 0.0)) AS standard_points,
       sum(COALESCE(hd.bonus_points_value, 0.0)) AS bonus_points
FROM hd LEFT JOIN best ON best.day = hd.partition_dt AND best.terminal_id = regexp_replace(hd.terminal_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')
GROUP BY 1, 2
