SELECT s.run_id, s.topic, coalesce(a.positive_polls, 0) AS positive_polls, a.mean_rate
FROM (SELECT DISTINCT run_id, topic FROM offset_polls) s
LEFT JOIN (
  SELECT run_id, topic, count(*) AS positive_polls, trunc(avg(total_raw))::BIGINT AS mean_rate
  FROM ({{throughput}}) WHERE total_raw > 0 GROUP BY ALL
) a USING (run_id, topic)
