-- When each run's failure became visible.
WITH k AS (SELECT run_id, min(kill_ts) AS kill_ts, count(DISTINCT host) AS killed_hosts FROM kills GROUP BY run_id),
ft AS ({{failed_tasks}}),
t AS (SELECT run_id, ts, total_raw FROM ({{throughput}}) WHERE topic = 'load-out'),
rt AS ({{recovery_time}}),
jp AS (SELECT DISTINCT * FROM job_polls)
SELECT k.run_id, k.kill_ts, k.killed_hosts,
       (SELECT min(ts) FROM ft WHERE ft.run_id = k.run_id AND ft.ts >= k.kill_ts) AS first_failed_log_ts,
       (SELECT min(ts) FROM jp WHERE jp.run_id = k.run_id AND jp.seq >= 1
          AND (jp.body IS NULL OR coalesce(json_extract_string(jp.body, '$.state') <> 'RUNNING', true))) AS first_not_running_ts,
       rt.recovery_ms
FROM k LEFT JOIN rt USING (run_id)
