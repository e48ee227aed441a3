-- Source subtasks' records-out rates cut to integers and summed per poll.
WITH m AS (
  SELECT run_id, ts, subtask,
         CASE WHEN regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]*)?') THEN CAST(regexp_extract(value, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS v
  FROM metric_polls WHERE metric = 'numRecordsOutPerSecond'
), s AS (SELECT run_id, ts, subtask, max(v) AS v FROM m GROUP BY ALL)
SELECT run_id, ts, count(v) AS subtasks, sum(v)::BIGINT AS source_rate FROM s GROUP BY ALL
