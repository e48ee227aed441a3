-- The sink's latency metrics per poll, integer parts.
WITH m AS (
  SELECT run_id, ts, subtask, metric,
         CASE WHEN regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]*)?') THEN CAST(regexp_extract(value, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS v
  FROM metric_polls WHERE metric IN ('latency_mean', 'latency_median', 'latency_p99')
)
SELECT run_id, ts, subtask, max(v) FILTER (WHERE metric = 'latency_mean') AS latency_mean,
       max(v) FILTER (WHERE metric = 'latency_median') AS latency_median,
       max(v) FILTER (WHERE metric = 'latency_p99') AS latency_p99
FROM m GROUP BY ALL
