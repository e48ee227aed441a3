SELECT run_id, seq, ts, msg AS message, split_part(substr(msg, 3), ' (', 1) AS task
FROM (SELECT run_id, seq, ts, substr(line, strpos(line, '- ')) AS msg FROM log_lines
      WHERE source = 'jobmanager' AND ends_with(line, 'RUNNING to FAILED.') AND strpos(line, '- ') > 0)
