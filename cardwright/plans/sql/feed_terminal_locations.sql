-- Outlet coordinates of 2024-08-10 with the hierarchy of that day (DuckDB).
WITH h AS (
  SELECT DISTINCT p.participant_id, regexp_replace(p.description, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS participant_name, o.participant_id AS outlet_id,
         regexp_replace(o.description, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS outlet_name, regexp_replace(t.terminal_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS terminal_id
  FROM participant p
  JOIN participant o ON o.parent_id = p.participant_id AND o.snapshot_date = DATE '2024-08-10'
  JOIN participant s ON s.parent_id = o.participant_id AND s.snapshot_date = DATE '2024-08-10'
  JOIN terminal t ON t.participant_id = s.participant_id AND t.snapshot_date = DATE '2024-08-10'
  WHERE p.snapshot_date = DATE '2024-08-10'
    AND regexp_replace(t.terminal_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') NOT IN ('TSTPOS01', 'TSTPOS02', 'TSTPOS03', 'TSTPOS04', 'TSTPOS05',
                                  'TSTPOS06', 'TSTPOS07', 'TSTPOS08', 'TSTPOS09', 'TSTPOS10')
),
o AS (SELECT DISTINCT outletid, latitude, longitude FROM outlet WHERE snapshot_date = DATE '2024-08-10'),
locs AS (
  SELECT DISTINCT o.outletid AS outlet_id, o.latitude, o.longitude, h.participant_id, h.participant_name,
         h.outlet_name, h.terminal_id
  FROM o LEFT JOIN h ON h.outlet_id = o.outletid
)
SELECT * FROM locs
