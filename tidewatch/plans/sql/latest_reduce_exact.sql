-- The window reduce folded over each run and key in arrival order.
WITH r AS (
  SELECT run_id, parallelism::BIGINT * coalesce(keys_per_partition, 1000) AS k FROM runs
), m AS (
  SELECT DISTINCT run_id, input_ts, data, key, lane, seq FROM messages
), g AS (
  SELECT run_id, key, count(*) AS n, max(input_ts) AS input_ts,
         arg_max(seq, (input_ts, seq)) AS seq, arg_max(data, (input_ts, seq)) AS data
  FROM m GROUP BY run_id, key
), w AS (
  SELECT g.*, (SELECT count(*) FROM m WHERE m.run_id = g.run_id AND m.key = g.key AND m.seq <= g.seq) AS winner_pos
  FROM g
)
SELECT w.run_id, w.key, w.input_ts, w.data, w.seq, w.n, w.n - greatest(w.winner_pos, 2) + 1 AS rekeys,
       list_reduce(list_concat([w.key], list_transform(range(w.n - greatest(w.winner_pos, 2) + 1), lambda i: 0::BIGINT)),
                   lambda a, z: ((a % r.k) * (103183 % r.k) + 116803) % r.k) AS out_key
FROM w JOIN r USING (run_id)
