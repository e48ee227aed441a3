-- First copy of every record of the at-least-once output topic, with its copy count.
WITH p AS ({{parsed_output}}),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, data ORDER BY "timestamp", "partition", "offset") AS rn,
             count(*) OVER (PARTITION BY run_id, data) AS copies FROM p)
SELECT run_id, data, "partition", "offset", input_ts, key, output_ts, copies FROM r WHERE rn = 1
