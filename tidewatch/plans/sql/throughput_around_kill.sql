-- Polls, mean and lowest total rate in the 30 s before, during and after the first kill.
WITH t AS ({{throughput}}),
k AS (SELECT run_id, min(kill_ts) AS kill_ts FROM kills GROUP BY run_id),
p AS (
  SELECT t.run_id, t.topic, t.total_raw,
         CASE WHEN t.ts - k.kill_ts >= -30000 AND t.ts - k.kill_ts < 0 THEN 'before'
              WHEN t.ts - k.kill_ts >= 0 AND t.ts - k.kill_ts < 30000 THEN 'during'
              WHEN t.ts - k.kill_ts >= 30000 AND t.ts - k.kill_ts < 60000 THEN 'after' END AS phase
  FROM t JOIN k USING (run_id)
)
SELECT run_id, topic, phase, count(*) AS polls, avg(total_raw) AS mean_rate, min(total_raw) AS min_rate
FROM p WHERE phase IS NOT NULL GROUP BY ALL
