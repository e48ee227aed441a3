-- Bytes received and sent per watched host in the 30 s after the first kill.
WITH k AS (SELECT run_id, min(kill_ts) AS kill_ts FROM kills GROUP BY run_id),
s AS (
  SELECT c.*, c.rx < lag(c.rx) OVER w AS drx, c.tx < lag(c.tx) OVER w AS dtx
  FROM ({{network_counters}}) c JOIN k USING (run_id)
  WHERE c.ts BETWEEN k.kill_ts AND k.kill_ts + 30000
  WINDOW w AS (PARTITION BY c.run_id, c.host ORDER BY c.ts, c.seq)
),
a AS (
  SELECT run_id, host, count(*) AS snapshots, count(rx) AS nrx, count(tx) AS ntx,
         arg_max(rx, (ts, seq)) - arg_min(rx, (ts, seq)) AS rxd, arg_max(tx, (ts, seq)) - arg_min(tx, (ts, seq)) AS txd,
         coalesce(bool_or(drx), false) AS anyrx, coalesce(bool_or(dtx), false) AS anytx
  FROM s GROUP BY ALL
)
SELECT a.run_id, a.host, a.host IN (SELECT host FROM kills WHERE kills.run_id = a.run_id) AS killed, snapshots,
       CASE WHEN nrx = snapshots AND nrx >= 2 AND NOT anyrx THEN rxd END AS rx_bytes,
       CASE WHEN ntx = snapshots AND ntx >= 2 AND NOT anytx THEN txd END AS tx_bytes
FROM a
