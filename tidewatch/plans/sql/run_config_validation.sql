-- Layout of each run's configuration line and whether it disagrees with the columns.
WITH p AS (SELECT run_id, checkpoint_interval_ms, state_size_bytes, parallelism, depth, kill_depth, operator,
                  string_split(config, ';') AS f FROM runs),
c AS (
  SELECT *, len(f) AS fields,
         CASE len(f) WHEN 23 THEN 'current' WHEN 14 THEN 'old' ELSE 'unknown' END AS layout,
         NOT (coalesce(regexp_full_match(f[1], '-?[0-9]+') AND try_cast(f[1] AS BIGINT) = checkpoint_interval_ms, false)
          AND coalesce(regexp_full_match(f[2], '-?[0-9]+') AND try_cast(f[2] AS BIGINT) = state_size_bytes, false)
          AND coalesce(regexp_full_match(f[3], '-?[0-9]+') AND try_cast(f[3] AS BIGINT) = parallelism, false)
          AND coalesce(regexp_full_match(f[4], '-?[0-9]+') AND try_cast(f[4] AS BIGINT) = depth, false)
          AND coalesce(regexp_full_match(f[5], '-?[0-9]+') AND try_cast(f[5] AS BIGINT) = kill_depth, false)
          AND coalesce(f[10] = operator, false)) AS bad
  FROM p
)
SELECT run_id, fields::INTEGER AS fields, layout, CASE WHEN layout = 'unknown' THEN NULL ELSE bad END AS mismatch FROM c
