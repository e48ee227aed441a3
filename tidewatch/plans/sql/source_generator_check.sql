-- Rate of each source lane over its trial against its share of the configured rate.
WITH g AS (
  SELECT trial_id, lane, count(*) AS records, min(input_ts) AS first_ts, max(input_ts) AS last_ts
  FROM (SELECT DISTINCT * FROM generator_log) GROUP BY trial_id, lane
), s AS (
  SELECT trial_id, unnest(range(0, parallelism))::INTEGER AS lane FROM generator_trials
), r AS (
  SELECT coalesce(s.trial_id, g.trial_id) AS trial_id, coalesce(s.lane, g.lane) AS lane, coalesce(records, 0) AS records, first_ts, last_ts
  FROM s FULL OUTER JOIN g ON s.trial_id = g.trial_id AND s.lane = g.lane
), c AS (
  SELECT r.*, CASE WHEN stopped_at > started_at THEN records / ((stopped_at - started_at) / 1000.0::DOUBLE) END AS offered_rate,
         CASE WHEN target_throughput >= 0 AND parallelism >= 1 THEN (target_throughput // parallelism)::BIGINT END AS configured_rate
  FROM r LEFT JOIN generator_trials t ON t.trial_id = r.trial_id
)
SELECT *, CASE WHEN configured_rate <> 0 THEN offered_rate / configured_rate END AS ratio FROM c
