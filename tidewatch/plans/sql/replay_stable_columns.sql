-- Replayable draws per record: seeded hash, clock and clock in whole seconds.
WITH m AS (SELECT DISTINCT run_id, input_ts, data, key, lane, seq FROM messages)
SELECT run_id, seq, ('0x' || substr(md5('123123:' || run_id::VARCHAR || ':' || seq::VARCHAR), 1, 8))::BIGINT AS random_value,
       input_ts AS clock_ms, input_ts // 1000 AS udf_value
FROM m
