-- Forward-mode map job: lane = input partition, key = data mod N + N * lane.
WITH r AS (
  SELECT run_id, coalesce(keys_per_partition, 1000)::BIGINT AS n
  FROM runs WHERE operator = 'map' AND shuffle = false
), t AS (
  SELECT run_id, "partition", "offset", string_split(try(decode(value)), ' ') AS tok
  FROM input_log
  WHERE octet_length(value) > 0 AND regexp_full_match(hex(value), '([0-7][0-9A-F])*')
), d AS (
  SELECT run_id, "partition", "offset", try_cast(tok[1] AS BIGINT) AS input_ts,
         try_cast(tok[2] AS BIGINT) AS data
  FROM t
  WHERE len(tok) >= 2 AND regexp_full_match(tok[1], '-?[0-9]+') AND regexp_full_match(tok[2], '[0-9]+')
)
SELECT d.run_id, d."partition", d."offset", d.input_ts, d.data, d.data % r.n + r.n * d."partition" AS key
FROM d JOIN r USING (run_id)
WHERE d.input_ts IS NOT NULL AND d.data IS NOT NULL
