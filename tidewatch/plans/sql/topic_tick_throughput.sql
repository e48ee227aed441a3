-- Records per partition and one-second append tick, idle ticks as zero.
WITH l AS (
  SELECT run_id, topic, "partition", "offset", epoch_us("timestamp") // 1000 AS t FROM input_log
  UNION ALL
  SELECT run_id, topic, "partition", "offset", epoch_us("timestamp") // 1000 AS t FROM output_log
), k AS (SELECT *, t - t % 1000 AS tick FROM l),
c AS (SELECT run_id, topic, "partition", tick, count(*) AS records, max("offset") AS mo FROM k GROUP BY ALL),
s AS (SELECT run_id, topic, min(tick) AS lo, max(tick) AS hi FROM k GROUP BY ALL),
p AS (SELECT DISTINCT run_id, topic, "partition" FROM k),
g AS (SELECT s.run_id, s.topic, p."partition", unnest(range(s.lo, s.hi + 1, 1000)) AS tick FROM s JOIN p USING (run_id, topic))
SELECT g.run_id, g.topic, g."partition", g.tick AS tick_start, coalesce(c.records, 0) AS records,
       coalesce(max(c.mo) OVER (PARTITION BY g.run_id, g.topic, g."partition" ORDER BY g.tick ROWS UNBOUNDED PRECEDING) + 1, 0) AS end_offset
FROM g LEFT JOIN c USING (run_id, topic, "partition", tick)
