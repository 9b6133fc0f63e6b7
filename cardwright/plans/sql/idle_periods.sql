-- Idle runs that fired, with start, first firing, end, samples and length (DuckDB).
WITH s AS (SELECT DISTINCT host, sample_ts, cpu_pct FROM usage_samples WHERE cpu_pct IS NOT NULL),
g AS (
  SELECT *, cpu_pct < 10 AS idle,
         sum(CASE WHEN cpu_pct < 10 THEN 0 ELSE 1 END) OVER (PARTITION BY host ORDER BY sample_ts, cpu_pct
                                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
  FROM s
),
r AS (SELECT *, min(sample_ts) FILTER (WHERE idle) OVER (PARTITION BY host, grp) AS run_start FROM g),
p AS (
  SELECT host, run_start,
         min(sample_ts) FILTER (WHERE epoch_us(sample_ts) - epoch_us(run_start) > 3600000000) AS first_fired,
         max(sample_ts) AS run_end, count(*) AS samples
  FROM r WHERE idle GROUP BY host, run_start
)
SELECT host, run_start, first_fired, run_end, samples,
       CAST(floor((epoch_us(run_end) - epoch_us(run_start)) / 1000000) AS BIGINT) AS idle_seconds
FROM p WHERE first_fired IS NOT NULL
