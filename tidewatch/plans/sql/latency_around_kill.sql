-- Latency percentiles in the 30 s before, during and after each run's first kill.
WITH p AS ({{parsed_output}}),
k AS (SELECT run_id, min(kill_ts) AS kill_ts FROM kills GROUP BY run_id),
l AS (
  SELECT p.run_id, p.output_ts - p.input_ts AS latency,
         CASE WHEN p.output_ts - k.kill_ts >= -30000 AND p.output_ts - k.kill_ts < 0 THEN 'before'
              WHEN p.output_ts - k.kill_ts >= 0 AND p.output_ts - k.kill_ts < 30000 THEN 'during'
              WHEN p.output_ts - k.kill_ts >= 30000 AND p.output_ts - k.kill_ts < 60000 THEN 'after' END AS phase
  FROM p JOIN k USING (run_id)
),
s AS (SELECT run_id, phase, count(*) AS n, list_sort(list(latency)) AS v FROM l WHERE phase IS NOT NULL GROUP BY ALL)
SELECT run_id, phase, n AS rows, ((v[(n - 1) * 1 // 2 + 1] * 2 + (v[((n - 1) * 1 + 1) // 2 + 1] - v[(n - 1) * 1 // 2 + 1]) * ((n - 1) * 1 % 2)) // 2)::BIGINT AS p50,
       ((v[(n - 1) * 99 // 100 + 1] * 100 + (v[((n - 1) * 99 + 99) // 100 + 1] - v[(n - 1) * 99 // 100 + 1]) * ((n - 1) * 99 % 100)) // 100)::BIGINT AS p99
FROM s
