-- Recovery statistics per combination of studied run parameters.
WITH t AS (SELECT run_id, ts, total_raw FROM ({{throughput}}) WHERE topic = 'load-out'),
rt AS ({{recovery_time}})
SELECT operator, parallelism, depth, checkpoint_interval_ms, state_size_bytes, count(*) AS runs,
       count(recovery_ms) AS recovered, count(*) - count(recovery_ms) AS never_recovered,
       avg(recovery_ms) AS mean_recovery_ms, max(recovery_ms) AS max_recovery_ms
FROM rt JOIN runs USING (run_id)
GROUP BY operator, parallelism, depth, checkpoint_interval_ms, state_size_bytes
