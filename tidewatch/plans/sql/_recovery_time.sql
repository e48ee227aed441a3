SELECT run_id, kill_ts, baseline_rate,
       CASE WHEN baseline_rate IS NULL THEN NULL WHEN dip IS NULL THEN 0 ELSE rec - kill_ts END AS recovery_ms
FROM (
  SELECT d.*, (SELECT min(ts) FROM t WHERE t.run_id = d.run_id AND t.ts > d.dip AND t.ts <= d.kill_ts + 60000
                                       AND t.total_raw >= 0.9 * d.baseline_rate) AS rec
  FROM (
    SELECT b.*, (SELECT min(ts) FROM t WHERE t.run_id = b.run_id AND t.ts > b.kill_ts AND t.ts <= b.kill_ts + 60000
                                         AND t.total_raw < 0.9 * b.baseline_rate) AS dip
    FROM (
      SELECT k.run_id, k.kill_ts,
             (SELECT avg(total_raw) FROM t WHERE t.run_id = k.run_id AND t.ts >= k.kill_ts - 10000 AND t.ts < k.kill_ts) AS baseline_rate
      FROM (SELECT run_id, min(kill_ts) AS kill_ts FROM kills GROUP BY run_id) k
      JOIN (SELECT DISTINCT run_id FROM offset_polls WHERE topic = 'load-out') o USING (run_id)
    ) b
  ) d
)
