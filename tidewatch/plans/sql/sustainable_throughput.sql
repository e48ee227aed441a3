-- Mean and best attempt throughput per configuration, with 90% and 50% targets.
WITH a AS (SELECT run_id, mean_rate FROM ({{mean_active_throughput}}) WHERE topic = 'load-out' AND mean_rate IS NOT NULL)
SELECT r.config, count(*) AS attempts, avg(a.mean_rate) AS mean_throughput, max(a.mean_rate) AS best_throughput,
       floor(0.9 * max(a.mean_rate))::BIGINT AS target_90, floor(0.5 * max(a.mean_rate))::BIGINT AS target_50
FROM runs r JOIN a USING (run_id) GROUP BY r.config
