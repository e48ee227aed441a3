-- Records behind an earlier record of their partition in creation time.
WITH p AS ({{parsed_output}}),
m AS (SELECT *, max(input_ts) OVER (PARTITION BY run_id, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM p)
SELECT run_id, "partition", count(*) AS rows, count(*) FILTER (WHERE input_ts < prior) AS behind,
       coalesce(max(prior - input_ts) FILTER (WHERE input_ts < prior), 0) AS max_step_back
FROM m GROUP BY ALL
