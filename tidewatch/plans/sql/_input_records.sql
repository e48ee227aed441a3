SELECT run_id, "partition", "offset", try_cast(tok[1] AS BIGINT) AS input_ts, try_cast(tok[2] AS BIGINT) AS data
FROM (
  SELECT run_id, "partition", "offset", string_split(try(decode(value)), ' ') AS tok
  FROM input_log
  WHERE octet_length(value) > 0 AND regexp_full_match(hex(value), '([0-7][0-9A-F])*')
)
WHERE len(tok) >= 2 AND regexp_full_match(tok[1], '-?[0-9]+') AND regexp_full_match(tok[2], '[0-9]+')
  AND try_cast(tok[1] AS BIGINT) IS NOT NULL AND try_cast(tok[2] AS BIGINT) IS NOT NULL
