-- Committed rows: first 333 ms tick at or after the batch's earliest commit.
WITH p AS ({{parsed_output}}),
c AS (SELECT run_id, batch_id, min(commit_ts) AS commit_ts FROM batch_commits GROUP BY ALL),
v AS (SELECT p.*, ((c.commit_ts + 332) // 333) * 333 AS visible_ts FROM p JOIN c USING (run_id, batch_id))
SELECT run_id, "partition", "offset", data, input_ts, output_ts, visible_ts, visible_ts - input_ts AS latency FROM v
