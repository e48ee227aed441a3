-- Records, states and replaced states of each trial of the in-graph job.
WITH g AS (SELECT DISTINCT trial_id, data, key FROM generator_log),
c AS (
  SELECT trial_id, count(*) AS records, count(DISTINCT key) AS keys,
         count(*) FILTER (WHERE ('0x' || md5('123123:1:' || data)[1:8])::BIGINT / 4294967296.0::DOUBLE < 0.0001) AS refreshes
  FROM g GROUP BY trial_id
), s AS (
  SELECT t.trial_id, coalesce(records, 0) AS records, coalesce(refreshes, 0) AS refreshes, keys_per_partition AS n,
         CASE WHEN shuffle THEN coalesce(keys, 0) WHEN keys_per_partition < 1 OR parallelism < 1 THEN 0
              ELSE keys_per_partition::BIGINT * parallelism END AS states
  FROM generator_trials t LEFT JOIN c USING (trial_id)
)
SELECT trial_id, records, states, refreshes, CASE WHEN n >= 1 THEN (states * (1000000 // n))::BIGINT END AS state_bytes FROM s
