-- Output rows repeating an earlier row's data, per second after the first kill.
WITH p AS ({{parsed_output}}),
k AS (SELECT run_id, min(kill_ts) AS kill_ts FROM kills GROUP BY run_id),
d AS (SELECT *, row_number() OVER (PARTITION BY run_id, data ORDER BY output_ts, "partition", "offset") AS c FROM p)
SELECT d.run_id, floor((d.output_ts - k.kill_ts) / 1000)::BIGINT AS second, count(*) AS duplicates,
       count(DISTINCT d.data) AS distinct_data
FROM d JOIN k USING (run_id) WHERE d.c > 1 GROUP BY ALL
