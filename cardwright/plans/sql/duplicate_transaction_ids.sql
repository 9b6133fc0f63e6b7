-- Transaction ids delivered more than once (DuckDB).
WITH g AS (
  SELECT transaction_id, count(*) AS copies, count(DISTINCT partition_dt) AS days FROM txn GROUP BY 1 HAVING count(*) > 1
),
v AS (SELECT transaction_id, count(*) AS variants FROM (SELECT DISTINCT * FROM txn) GROUP BY 1)
SELECT g.transaction_id, g.copies, g.days, v.variants = 1 AS identical FROM g JOIN v USING (transaction_id)
