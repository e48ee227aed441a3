-- One row per task of each run's first non-empty job listing.
SELECT run_id, depth, subtask, vertex_id, vertex_name, host, position FROM ({{task_placement}})
