SELECT c.* FROM (
  SELECT run_id, seq, f[1] AS group_id, f[3]::INTEGER AS "partition", f[5]::BIGINT AS "offset", f[8]::BIGINT AS commit_ts
  FROM (SELECT run_id, seq, regexp_split_to_array(regexp_replace(translate(line, '[,]:', '    '), '^\s+', ''), '\s+') AS f
        FROM log_lines
        WHERE source = 'offsets'
          AND regexp_full_match(line, '\[[^\[\],:]*,[^\[\],:]*,-?[0-9]+\]::\[OffsetMetadata\[-?[0-9]+,NO_METADATA\],CommitTime -?[0-9]+,ExpirationTime -?[0-9]+\]'))
) c JOIN (
  SELECT run_id, arg_max(f1, seq) AS group_id FROM (
    SELECT run_id, seq, regexp_split_to_array(regexp_replace(translate(line, '[,]:', '    '), '^\s+', ''), '\s+')[1] AS f1
    FROM log_lines
    WHERE source = 'offsets'
      AND regexp_full_match(line, '\[[^\[\],:]*,[^\[\],:]*,-?[0-9]+\]::\[OffsetMetadata\[-?[0-9]+,NO_METADATA\],CommitTime -?[0-9]+,ExpirationTime -?[0-9]+\]')
  ) WHERE starts_with(f1, 'bench-grp') GROUP BY run_id
) g USING (run_id, group_id)
