-- One sample per 333 ms tick and partition, partitions aligned by position.
WITH p AS ({{parsed_output}}),
l AS (
  SELECT run_id, "partition", "offset", input_ts, output_ts, 0::BIGINT AS visible_ts,
         output_ts - input_ts AS latency, output_ts - output_ts % 333 AS tick
  FROM p WHERE output_ts % 333 < 50
),
s AS (
  SELECT run_id, "partition", tick, min("offset") AS "offset", arg_min(input_ts, "offset") AS input_ts,
         arg_min(output_ts, "offset") AS output_ts, arg_min(visible_ts, "offset") AS visible_ts,
         arg_min(latency, "offset") AS latency
  FROM l GROUP BY ALL
),
n AS (SELECT *, row_number() OVER (PARTITION BY run_id, "partition" ORDER BY input_ts, "offset") AS position FROM s),
pc AS (SELECT run_id, count(DISTINCT "partition") AS p FROM output_log GROUP BY run_id),
cnt AS (SELECT run_id, "partition", count(*) AS c FROM n GROUP BY ALL),
keep AS (
  SELECT pc.run_id, CASE WHEN count(cnt."partition") = pc.p THEN min(cnt.c) ELSE 0 END AS k
  FROM pc LEFT JOIN cnt ON cnt.run_id = pc.run_id AND cnt."partition" < pc.p GROUP BY pc.run_id, pc.p
)
SELECT n.run_id, n.position::BIGINT AS position,
  max(CASE WHEN "partition" = 0 THEN input_ts END) AS input_0,
  max(CASE WHEN "partition" = 0 THEN output_ts END) AS output_0,
  max(CASE WHEN "partition" = 0 THEN visible_ts END) AS visible_0,
  max(CASE WHEN "partition" = 0 THEN latency END) AS latency_0,
  max(CASE WHEN "partition" = 1 THEN input_ts END) AS input_1,
  max(CASE WHEN "partition" = 1 THEN output_ts END) AS output_1,
  max(CASE WHEN "partition" = 1 THEN visible_ts END) AS visible_1,
  max(CASE WHEN "partition" = 1 THEN latency END) AS latency_1,
  max(CASE WHEN "partition" = 2 THEN input_ts END) AS input_2,
  max(CASE WHEN "partition" = 2 THEN output_ts END) AS output_2,
  max(CASE WHEN "partition" = 2 THEN visible_ts END) AS visible_2,
  max(CASE WHEN "partition" = 2 THEN latency END) AS latency_2,
  max(CASE WHEN "partition" = 3 THEN input_ts END) AS input_3,
  max(CASE WHEN "partition" = 3 THEN output_ts END) AS output_3,
  max(CASE WHEN "partition" = 3 THEN visible_ts END) AS visible_3,
  max(CASE WHEN "partition" = 3 THEN latency END) AS latency_3
FROM n JOIN keep USING (run_id) WHERE n.position <= keep.k
GROUP BY n.run_id, n.position
