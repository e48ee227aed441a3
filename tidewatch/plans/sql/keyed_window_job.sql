-- Latest record per run, sliding window and group key, leaving out rows whose window had closed.
WITH r AS (
  SELECT run_id, depth, parallelism::BIGINT * coalesce(keys_per_partition, 1000) AS k,
         coalesce(window_size_ms, 1000)::BIGINT AS size, coalesce(window_slide_ms, 100)::BIGINT AS slide
  FROM runs WHERE coalesce(shuffle, true)
), m AS (
  SELECT DISTINCT run_id, input_ts, data, key, lane, seq FROM messages
), p AS (
  SELECT m.*, r.k, r.size, r.slide,
         list_reduce(list_concat([m.key], list_transform(range(greatest(r.depth - 1, 0)), lambda i: 0::BIGINT)),
                     lambda a, z: ((a % r.k) * (103183 % r.k) + 116803) % r.k) AS group_key,
         max(m.input_ts) OVER (PARTITION BY m.run_id ORDER BY m.seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM m JOIN r USING (run_id)
), w AS (
  SELECT p.*, ws.j * p.slide AS window_start
  FROM p, LATERAL (SELECT unnest(range((p.input_ts - p.size) // p.slide + 1, p.input_ts // p.slide + 1)) AS j) ws
), f AS (
  SELECT * FROM w WHERE prior_max IS NULL OR prior_max < window_start + size
), g AS (
  SELECT run_id, window_start, group_key, any_value(k) AS k, count(*) AS n,
         arg_max(data, (input_ts, seq)) AS data, max(input_ts) AS input_ts
  FROM f GROUP BY run_id, window_start, group_key
)
SELECT run_id, window_start, group_key, input_ts, data,
       CASE WHEN n = 1 THEN group_key ELSE ((group_key % k) * (103183 % k) + 116803) % k END AS key, n
FROM g
