-- Latest record per run and sliding window across all keys (forward mode).
WITH r AS (
  SELECT run_id, parallelism::BIGINT * coalesce(keys_per_partition, 1000) AS k,
         coalesce(window_size_ms, 1000)::BIGINT AS size, coalesce(window_slide_ms, 100)::BIGINT AS slide
  FROM runs WHERE shuffle = false
), m AS (
  SELECT DISTINCT run_id, input_ts, data, key, lane, seq FROM messages
), p AS (
  SELECT m.*, r.k, r.size, r.slide,
         max(m.input_ts) OVER (PARTITION BY m.run_id ORDER BY m.seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM m JOIN r USING (run_id)
), w AS (
  SELECT p.*, ws.j * p.slide AS window_start
  FROM p, LATERAL (SELECT unnest(range((p.input_ts - p.size) // p.slide + 1, p.input_ts // p.slide + 1)) AS j) ws
), g AS (
  SELECT run_id, window_start, any_value(k) AS k, count(*) AS n,
         arg_max(data, (input_ts, seq)) AS data, arg_max(key, (input_ts, seq)) AS skey, max(input_ts) AS input_ts
  FROM w WHERE prior_max IS NULL OR prior_max < window_start + size
  GROUP BY run_id, window_start
)
SELECT run_id, window_start, input_ts, data,
       CASE WHEN n = 1 THEN skey ELSE ((skey % k) * (103183 % k) + 116803) % k END AS key, n
FROM g
