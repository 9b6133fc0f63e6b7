-- Unbroken stretches of snapshot days with an equal assignment of a terminal (DuckDB).
WITH days AS (
  SELECT d, row_number() OVER (ORDER BY d) AS n
  FROM (SELECT DISTINCT snapshot_date AS d FROM participant WHERE snapshot_date IN (SELECT snapshot_date FROM terminal))
), daily AS (
  SELECT DISTINCT days.n, days.d, p.participant_id, regexp_replace(p.description, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS participant_name,
         o.participant_id AS outlet_id, regexp_replace(o.description, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS outlet_name, regexp_replace(t.terminal_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS terminal_id
  FROM days
  JOIN participant p ON p.snapshot_date = days.d
  JOIN participant o ON o.snapshot_date = days.d AND o.parent_id = p.participant_id
  JOIN participant s ON s.snapshot_date = days.d AND s.parent_id = o.participant_id
  JOIN terminal t ON t.snapshot_date = days.d AND t.participant_id = s.participant_id
  WHERE regexp_replace(t.terminal_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') NOT IN ('TSTPOS01', 'TSTPOS02', 'TSTPOS03', 'TSTPOS04', 'TSTPOS05', 'TSTPOS06', 'TSTPOS07', 'TSTPOS08', 'TSTPOS09', 'TSTPOS10')
), begun AS (
  SELECT *, coalesce(n - lag(n) OVER own > 1, true) AS starts FROM daily
  WINDOW own AS (PARTITION BY participant_id, participant_name, outlet_id, outlet_name, terminal_id ORDER BY n)
), numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY participant_id, participant_name, outlet_id, outlet_name, terminal_id ORDER BY n) AS period FROM begun
)
SELECT participant_id, participant_name, outlet_id, outlet_name, terminal_id, min(d) AS valid_from, max(d) AS valid_to
FROM numbered GROUP BY participant_id, participant_name, outlet_id, outlet_name, terminal_id, period
