-- Ascending watermark per source lane after each record.
WITH m AS (SELECT DISTINCT run_id, input_ts, data, key, lane, seq FROM messages),
p AS (
  SELECT *, max(input_ts) OVER (PARTITION BY run_id, lane ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM m
)
SELECT run_id, seq, lane, input_ts, greatest(coalesce(prior_max, input_ts), input_ts) - 1 AS watermark,
       prior_max - 1 AS previous_watermark, coalesce(input_ts <= prior_max - 1, false) AS behind
FROM p
