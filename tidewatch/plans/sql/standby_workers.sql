-- Hosts in exactly one of: used by the job, listed by the cluster.
WITH u AS (SELECT DISTINCT run_id, host FROM ({{task_placement}})),
l AS (SELECT DISTINCT run_id, host FROM worker_polls)
SELECT run_id, host, true AS listed FROM (SELECT * FROM l EXCEPT SELECT * FROM u)
UNION ALL
SELECT run_id, host, false AS listed FROM (SELECT * FROM u EXCEPT SELECT * FROM l)
