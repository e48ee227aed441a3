-- Time from the first kill until output throughput regains 90% of its pre-kill mean.
WITH t AS (SELECT run_id, ts, total_raw FROM ({{throughput}}) WHERE topic = 'load-out')
{{recovery_time}}
