-- Summed latest end offsets of both topics at every output-topic poll.
WITH p AS (SELECT DISTINCT run_id, topic, ts, "partition", high FROM offset_polls),
q AS (SELECT DISTINCT run_id, ts FROM p WHERE topic = 'load-out'),
latest AS (
  SELECT q.run_id, q.ts, p.topic, p."partition", arg_max(p.high, p.ts) AS high
  FROM q JOIN p ON p.run_id = q.run_id AND p.ts <= q.ts AND p.topic IN ('load-in', 'load-out')
  GROUP BY ALL
)
SELECT q.run_id, q.ts, coalesce(sum(high) FILTER (WHERE topic = 'load-in'), 0)::BIGINT AS input_end,
       coalesce(sum(high) FILTER (WHERE topic = 'load-out'), 0)::BIGINT AS output_end,
       (coalesce(sum(high) FILTER (WHERE topic = 'load-in'), 0) - coalesce(sum(high) FILTER (WHERE topic = 'load-out'), 0))::BIGINT AS lag
FROM q LEFT JOIN latest USING (run_id, ts) GROUP BY q.run_id, q.ts
