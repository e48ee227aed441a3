-- Each logged kill checked against the task placement.
WITH tp AS ({{task_placement}})
SELECT k.run_id, k.host, k.depth, k.subtask, k.kill_ts, tp.host AS placed_host, coalesce(tp.host = k.host, false) AS matches,
       k.kill_ts - (SELECT arg_min(j.ts, j.seq) FROM job_polls j WHERE j.body IS NOT NULL AND j.run_id = k.run_id) AS kill_offset_ms
FROM kills k LEFT JOIN tp ON tp.run_id = k.run_id AND tp.depth = k.depth AND tp.subtask = k.subtask
