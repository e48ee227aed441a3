-- First poll at which a worker's non-zero output count grew.
WITH p AS (SELECT DISTINCT * FROM worker_polls),
l AS (SELECT *, lag(out_lines) OVER (PARTITION BY run_id, host ORDER BY seq) AS prev FROM p)
SELECT run_id, host, min(seq)::INTEGER AS first_seq, arg_min(ts, seq) AS ts
FROM l WHERE prev IS NOT NULL AND prev <> 0 AND out_lines > prev GROUP BY ALL
