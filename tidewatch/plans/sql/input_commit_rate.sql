-- Rate of committed input offsets per run and partition.
WITH c AS ({{committed_offsets}}),
l AS (SELECT *, lag(commit_ts) OVER w AS pts, lag("offset") OVER w AS po, row_number() OVER w AS n
      FROM c WINDOW w AS (PARTITION BY run_id, "partition" ORDER BY commit_ts, seq))
SELECT run_id, "partition", seq, commit_ts, "offset",
       CASE WHEN commit_ts > pts AND "offset" >= po THEN ("offset" - po) / ((commit_ts - pts) / 1000) END AS records_per_s
FROM l WHERE n > 1
