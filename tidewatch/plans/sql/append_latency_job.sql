-- Latency of every parsed output row: append time minus creation time.
WITH p AS ({{parsed_output}})
SELECT run_id, "partition", "offset", data, input_ts, output_ts, 0::BIGINT AS visible_ts,
       output_ts - input_ts AS latency
FROM p
