-- Forward-mode slot state of stage 1 after a run: rows and version per lane and slot.
WITH r AS (
  SELECT run_id, access_state, coalesce(keys_per_partition, 1000) AS n,
         state_size_bytes // coalesce(keys_per_partition, 1000) AS state_bytes
  FROM runs WHERE shuffle = false
), m AS (SELECT DISTINCT run_id, input_ts, data, key, lane, seq FROM messages)
SELECT m.run_id, m.lane, m.key % r.n AS slot, count(*) AS rows,
       1 + sum(CASE WHEN ('0x' || substr(md5('123123:1:' || m.data::VARCHAR), 1, 8))::BIGINT / 4294967296.0 < r.access_state THEN 1 ELSE 0 END) AS state_version,
       r.state_bytes
FROM m JOIN r USING (run_id)
GROUP BY m.run_id, m.lane, m.key % r.n, r.access_state, r.state_bytes
