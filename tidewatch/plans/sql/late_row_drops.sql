-- Pairs of a record and a window that had closed before the record arrived.
WITH r AS (
  SELECT run_id, coalesce(window_size_ms, 1000)::BIGINT AS size, coalesce(window_slide_ms, 100)::BIGINT AS slide FROM runs
), m AS (SELECT DISTINCT run_id, input_ts, data, key, lane, seq FROM messages),
p AS (
  SELECT m.*, r.size, r.slide,
         max(m.input_ts) OVER (PARTITION BY m.run_id ORDER BY m.seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM m JOIN r USING (run_id)
), w AS (
  SELECT p.*, ws.j * p.slide AS window_start
  FROM p, LATERAL (SELECT unnest(range((p.input_ts - p.size) // p.slide + 1, p.input_ts // p.slide + 1)) AS j) ws
)
SELECT run_id, seq, window_start, input_ts, data FROM w WHERE prior_max >= window_start + size
