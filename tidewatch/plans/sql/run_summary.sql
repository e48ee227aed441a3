-- One row per run: configuration with throughput, recovery, kills, tail latency and delivery.
WITH t AS (SELECT run_id, ts, total_raw FROM ({{throughput}}) WHERE topic = 'load-out'),
rt AS ({{recovery_time}}),
st AS (SELECT run_id, steady_mean FROM ({{steady_state_mean}}) WHERE topic = 'load-out'),
ma AS (SELECT run_id, mean_rate FROM ({{mean_active_throughput}}) WHERE topic = 'load-out'),
po AS ({{parsed_output}}),
lat AS (SELECT run_id, ((v[(n - 1) * 99 // 100 + 1] * 100 + (v[((n - 1) * 99 + 99) // 100 + 1] - v[(n - 1) * 99 // 100 + 1]) * ((n - 1) * 99 % 100)) // 100)::BIGINT AS latency_p99
        FROM (SELECT run_id, count(*) AS n, list_sort(list(output_ts - input_ts)) AS v FROM po GROUP BY run_id)),
inp AS ({{input_records}}),
outp AS (SELECT * FROM po),
ar AS (SELECT run_id FROM runs WHERE operator = 'map' AND run_id IN (SELECT run_id FROM input_log)),
au AS ({{delivery_audit}}),
kc AS (SELECT run_id, count(*) AS kills FROM kills GROUP BY run_id)
SELECT r.run_id, r.operator, r.parallelism, r.depth, r.checkpoint_interval_ms, r.state_size_bytes, r.transactional,
       st.steady_mean AS steady_throughput, ma.mean_rate AS active_throughput, rt.recovery_ms,
       coalesce(kc.kills, 0) AS kills, lat.latency_p99, au.lost, au.extra_copies
FROM runs r LEFT JOIN st USING (run_id) LEFT JOIN ma USING (run_id) LEFT JOIN rt USING (run_id)
LEFT JOIN kc USING (run_id) LEFT JOIN lat USING (run_id) LEFT JOIN au USING (run_id)
