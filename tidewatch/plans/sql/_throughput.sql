SELECT run_id, topic, ts, trunc(list_sum(list(rate ORDER BY "partition")))::BIGINT AS total,
       list_sum(list(rate ORDER BY "partition")) AS total_raw,
       trunc(max(rate) FILTER (WHERE "partition" = 0))::BIGINT AS rate_0,
       trunc(max(rate) FILTER (WHERE "partition" = 1))::BIGINT AS rate_1,
       trunc(max(rate) FILTER (WHERE "partition" = 2))::BIGINT AS rate_2,
       trunc(max(rate) FILTER (WHERE "partition" = 3))::BIGINT AS rate_3
FROM (
  SELECT run_id, topic, "partition", ts, (high - ph) / ((ts - pts) / 1000) AS rate
  FROM (
    SELECT *, lag(ts) OVER w AS pts, lag(high) OVER w AS ph
    FROM (SELECT DISTINCT run_id, topic, ts, "partition", high FROM offset_polls)
    WINDOW w AS (PARTITION BY run_id, topic, "partition" ORDER BY ts)
  )
  WHERE pts IS NOT NULL AND ts <> pts
)
GROUP BY ALL
