-- Input values the decoder rejects, with the first failing check.
WITH t AS (
  SELECT run_id, "partition", "offset", value,
         octet_length(value) = 0 AS is_empty,
         NOT regexp_full_match(hex(value), '([0-7][0-9A-F])*') AS non_ascii,
         string_split(try(decode(value)), ' ') AS tok
  FROM input_log
), c AS (
  SELECT *,
    CASE WHEN is_empty THEN 'empty'
         WHEN non_ascii THEN 'not_ascii'
         WHEN len(tok) < 2 THEN 'too_few_tokens'
         WHEN NOT regexp_full_match(tok[1], '-?[0-9]+') OR try_cast(tok[1] AS BIGINT) IS NULL THEN 'bad_input_ts'
         WHEN NOT regexp_full_match(tok[2], '[0-9]+') OR try_cast(tok[2] AS BIGINT) IS NULL THEN 'bad_data'
    END AS reason
  FROM t
)
SELECT run_id, "partition", "offset", reason, try(decode(value)) AS value_text FROM c WHERE reason IS NOT NULL
