-- The state version that each record meets at every stage: one more than the replacements of its state so far.
WITH r AS (
  SELECT run_id, coalesce(shuffle, true) AS shuffled, access_state, coalesce(keys_per_partition, 1000)::BIGINT AS n,
         parallelism::BIGINT * coalesce(keys_per_partition, 1000) AS k,
         unnest(range(1, CASE WHEN operator = 'window' THEN depth ELSE depth + 1 END))::INTEGER AS stage
  FROM runs
), m AS (
  SELECT m.run_id, m.seq, r.stage, m.lane, r.n, shuffled,
         CASE WHEN shuffled THEN list_reduce(list_concat([m.key], list_transform(range(stage - 1), lambda i: 0::BIGINT)), lambda a, z: ((a % k) * (103183 % k) + 116803) % k)
              ELSE m.key END AS stage_key,
         (('0x' || md5('123123:' || stage || ':' || m.data)[1:8])::BIGINT / 4294967296.0::DOUBLE < access_state)::BIGINT AS refresh
  FROM (SELECT DISTINCT * FROM messages) m JOIN r USING (run_id)
)
SELECT run_id, seq, stage, stage_key,
       (1 + sum(refresh) OVER (PARTITION BY run_id, stage, CASE WHEN shuffled THEN stage_key ELSE lane * n + stage_key % n END ORDER BY seq))::BIGINT AS state_version
FROM m
