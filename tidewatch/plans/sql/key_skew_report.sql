-- Spread of each run's records over keys and lanes.
WITH m AS (SELECT DISTINCT run_id, input_ts, data, key, lane, seq FROM messages),
k AS (SELECT run_id, key, count(*) AS c FROM m GROUP BY ALL),
kr AS (
  SELECT run_id, sum(c)::BIGINT AS rows, count(*) AS distinct_keys,
         arg_max(key, (c, -key)) AS hot_key, max(c) AS hot_rows
  FROM k GROUP BY run_id
),
l AS (SELECT run_id, lane, count(*) AS c FROM m GROUP BY ALL),
lr AS (SELECT run_id, max(c) AS max_lane_rows, min(c) AS min_lane_rows FROM l GROUP BY run_id)
SELECT kr.run_id, rows, distinct_keys, hot_key, hot_rows, hot_rows / rows AS hot_share, max_lane_rows, min_lane_rows
FROM kr JOIN lr USING (run_id)
