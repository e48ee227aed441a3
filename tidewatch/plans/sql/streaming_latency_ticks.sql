-- Rows, mean and maximum latency per run and one-second append tick.
WITH p AS ({{parsed_output}})
SELECT run_id, output_ts - output_ts % 1000 AS tick_start, count(*) AS rows,
       avg(output_ts - input_ts) AS mean_latency, max(output_ts - input_ts) AS max_latency
FROM p GROUP BY ALL
