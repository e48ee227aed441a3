SELECT run_id, topic, count(*) FILTER (WHERE pos > 8 AND pos <= cnt - 9) AS rows_used,
       trunc(avg(total) FILTER (WHERE pos > 8 AND pos <= cnt - 9))::BIGINT AS steady_mean
FROM (
  SELECT run_id, topic, total, row_number() OVER (PARTITION BY run_id, topic ORDER BY ts) AS pos,
         count(*) OVER (PARTITION BY run_id, topic) AS cnt
  FROM ({{throughput}})
)
GROUP BY ALL
