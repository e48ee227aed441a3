-- Per-second network rates between consecutive snapshots; resets give null.
WITH c AS ({{network_counters}}),
l AS (SELECT *, lag(ts) OVER w AS pts, lag(rx) OVER w AS prx, lag(tx) OVER w AS ptx, row_number() OVER w AS n
      FROM c WINDOW w AS (PARTITION BY run_id, host ORDER BY ts, seq))
SELECT run_id, host, seq, ts,
       CASE WHEN ts > pts AND rx >= prx THEN (rx - prx) / ((ts - pts) / 1000) END AS rx_per_s,
       CASE WHEN ts > pts AND tx >= ptx THEN (tx - ptx) / ((ts - pts) / 1000) END AS tx_per_s
FROM l WHERE n > 1
