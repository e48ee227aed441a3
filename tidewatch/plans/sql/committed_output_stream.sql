-- Output rows whose batch has a commit record, with the earliest commit time.
WITH c AS (SELECT run_id, batch_id, min(commit_ts) AS commit_ts FROM batch_commits GROUP BY ALL)
SELECT o.run_id, o."partition", o."offset", o.batch_id, c.commit_ts, try(decode(o.value)) AS value_text
FROM output_log o JOIN c USING (run_id, batch_id)
