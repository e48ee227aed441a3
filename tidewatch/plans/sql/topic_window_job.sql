-- Windows of the input topic: latest record per run, group and sliding window, in the run's time notion.
WITH r AS (
  SELECT run_id, depth, coalesce(shuffle, true) AS shuffled, time_notion = 'event' AS by_event,
         parallelism::BIGINT * coalesce(keys_per_partition, 1000) AS k,
         coalesce(window_size_ms, 1000)::BIGINT AS size, coalesce(window_slide_ms, 100)::BIGINT AS slide
  FROM runs
), t AS (
  SELECT r.*, i."partition", i."offset", i.input_ts, i.data, l."timestamp" AS appended,
         CASE WHEN by_event THEN i.input_ts ELSE epoch_ms(l."timestamp") END AS t,
         list_reduce(list_concat([i.data], list_transform(range(CASE WHEN shuffled THEN depth ELSE 1 END), lambda z: 0::BIGINT)),
                     lambda a, z: ((a % k) * (103183 % k) + 116803) % k) AS key
  FROM ({{input_records}}) i JOIN input_log l USING (run_id, "partition", "offset") JOIN r USING (run_id)
), p AS (
  SELECT *, max(t) OVER (PARTITION BY run_id, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS passed
  FROM t
), w AS (
  SELECT *, unnest(generate_series((t - size) // slide * slide, t, slide)) AS s FROM p
), m AS (
  SELECT *, s AS window_start, CASE WHEN shuffled THEN key END AS group_key FROM w
  WHERE s <= t AND s + size > t AND (passed IS NULL OR passed < s + size)
)
SELECT run_id, window_start, group_key, (max(o)).input_ts AS input_ts, (max(o)).data AS data,
       CASE WHEN count(*) = 1 THEN (max(o)).key ELSE ((max(o)).key * (103183 % any_value(k)) + 116803) % any_value(k) END AS key, count(*) AS n
FROM (SELECT *, {'input_ts': input_ts, 'appended': appended, 'p': "partition", 'o': "offset", 'data': data, 'key': key} AS o FROM m)
GROUP BY run_id, window_start, group_key
