-- Longest gap between output appends in the range [kill - 10 s, kill + 60 s].
WITH k AS (SELECT run_id, min(kill_ts) AS kill_ts FROM kills GROUP BY run_id),
t AS (
  SELECT o.run_id, epoch_us(o."timestamp") // 1000 AS t FROM output_log o JOIN k USING (run_id)
  WHERE epoch_us(o."timestamp") // 1000 BETWEEN k.kill_ts - 10000 AND k.kill_ts + 60000
),
pts AS (
  SELECT run_id, t FROM t UNION SELECT run_id, kill_ts - 10000 FROM k UNION SELECT run_id, kill_ts + 60000 FROM k
),
g AS (SELECT run_id, t, lag(t) OVER (PARTITION BY run_id ORDER BY t) AS prev FROM pts),
best AS (SELECT run_id, max(t - prev) AS gap_ms FROM g GROUP BY run_id)
SELECT k.run_id, k.kill_ts, (SELECT min(prev) FROM g WHERE g.run_id = k.run_id AND g.t - g.prev = best.gap_ms) AS gap_start,
       best.gap_ms, (SELECT count(*) FROM t WHERE t.run_id = k.run_id) AS rows_in_range
FROM k JOIN best USING (run_id)
