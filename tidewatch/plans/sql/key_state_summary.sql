-- Keyed state of stage 1 after a run: rows, version and bytes per key.
WITH r AS (
  SELECT run_id, access_state, state_size_bytes // coalesce(keys_per_partition, 1000) AS state_bytes
  FROM runs WHERE coalesce(shuffle, true)
), m AS (SELECT DISTINCT run_id, input_ts, data, key, lane, seq FROM messages)
SELECT m.run_id, m.key, count(*) AS rows,
       1 + sum(CASE WHEN ('0x' || substr(md5('123123:1:' || m.data::VARCHAR), 1, 8))::BIGINT / 4294967296.0 < r.access_state THEN 1 ELSE 0 END) AS state_version,
       r.state_bytes
FROM m JOIN r USING (run_id)
GROUP BY m.run_id, m.key, r.access_state, r.state_bytes
