-- Samples idle for more than 3600 s below 10% CPU, with their run start (DuckDB).
WITH s AS (SELECT DISTINCT host, sample_ts, cpu_pct FROM usage_samples WHERE cpu_pct IS NOT NULL),
g AS (
  SELECT *, cpu_pct < 10 AS idle,
         sum(CASE WHEN cpu_pct < 10 THEN 0 ELSE 1 END) OVER (PARTITION BY host ORDER BY sample_ts, cpu_pct
                                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
  FROM s
),
r AS (SELECT *, min(sample_ts) FILTER (WHERE idle) OVER (PARTITION BY host, grp) AS run_start FROM g)
SELECT host, sample_ts, cpu_pct, run_start,
       CAST(floor((epoch_us(sample_ts) - epoch_us(run_start)) / 1000000) AS BIGINT) AS idle_seconds
FROM r WHERE idle AND epoch_us(sample_ts) - epoch_us(run_start) > 3600000000
