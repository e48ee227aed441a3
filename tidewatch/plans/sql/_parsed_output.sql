SELECT run_id, "partition", "offset", "timestamp", batch_id, output_ts,
       try_cast(s_in AS BIGINT) AS input_ts, try_cast(s_d AS BIGINT) AS data, try_cast(s_k AS BIGINT) AS key
FROM (
  SELECT run_id, "partition", "offset", "timestamp", batch_id, epoch_us("timestamp") // 1000 AS output_ts,
         json_type(js, '$.inputTS') AS t_in, json_extract_string(js, '$.inputTS') AS s_in,
         json_type(js, '$.data') AS t_d, json_extract_string(js, '$.data') AS s_d,
         json_type(js, '$.key') AS t_k, json_extract_string(js, '$.key') AS s_k
  FROM (
    SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS js
    FROM (SELECT *, try(decode(value)) AS txt FROM output_log)
  )
)
WHERE t_d IN ('BIGINT', 'UBIGINT') AND try_cast(s_d AS BIGINT) IS NOT NULL
  AND t_k IN ('BIGINT', 'UBIGINT') AND try_cast(s_k AS BIGINT) IS NOT NULL
  AND (t_in IN ('BIGINT', 'UBIGINT') OR (t_in = 'VARCHAR' AND regexp_full_match(s_in, '-?[0-9]+')))
  AND try_cast(s_in AS BIGINT) IS NOT NULL
