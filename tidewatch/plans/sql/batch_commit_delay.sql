-- Per committed batch: rows written and delay from the last write to the commit.
WITH c AS (SELECT run_id, batch_id, min(commit_ts) AS commit_ts, count(*) AS commits FROM batch_commits GROUP BY ALL),
o AS (SELECT run_id, batch_id, count(*) AS rows, max(epoch_us("timestamp") // 1000) AS last_append_ts
      FROM output_log WHERE batch_id IS NOT NULL GROUP BY ALL)
SELECT c.run_id, c.batch_id, c.commit_ts, c.commits, coalesce(o.rows, 0) AS rows, o.last_append_ts,
       c.commit_ts - o.last_append_ts AS delay_ms
FROM c LEFT JOIN o USING (run_id, batch_id)
