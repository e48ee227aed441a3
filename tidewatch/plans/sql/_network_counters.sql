SELECT run_id, host, seq, ts,
       CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN try_cast(f[2] AS BIGINT) END AS rx,
       CASE WHEN regexp_full_match(f[10], '[0-9]+') THEN try_cast(f[10] AS BIGINT) END AS tx
FROM (SELECT run_id, host, seq, ts, regexp_split_to_array(regexp_replace(line, '^\s+', ''), '\s+') AS f
      FROM log_lines WHERE source = 'network')
WHERE f[1] = 'eth0:'
