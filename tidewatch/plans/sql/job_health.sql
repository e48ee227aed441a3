-- Verdict per run from state polls 1 to 10.
WITH p AS (SELECT run_id, seq, json_extract_string(body, '$.state') AS state FROM (SELECT DISTINCT * FROM job_polls) WHERE seq BETWEEN 1 AND 10),
b AS (SELECT run_id, min(seq) AS first_seq, min(seq) FILTER (WHERE state IS NULL OR state <> 'RUNNING') AS bad_seq FROM p GROUP BY run_id)
SELECT b.run_id,
       CASE WHEN bad_seq IS NULL THEN 'healthy' WHEN p.state IS NOT NULL THEN 'other_state'
            WHEN first_seq < bad_seq THEN 'stopped' ELSE 'never_seen' END AS verdict,
       bad_seq::INTEGER AS decided_seq, p.state
FROM b LEFT JOIN p ON p.run_id = b.run_id AND p.seq = b.bad_seq
