-- Output records with the first input record of the same id.
WITH i AS (
  SELECT run_id, data, min(epoch_us(l."timestamp") // 1000) AS source_ts
  FROM ({{input_records}}) r JOIN input_log l USING (run_id, "partition", "offset") GROUP BY run_id, data
)
SELECT o.run_id, o."partition", o."offset", o.data, o.input_ts, i.source_ts, o.output_ts,
       i.source_ts - o.input_ts AS producer_ms, o.output_ts - i.source_ts AS transit_ms
FROM ({{parsed_output}}) o LEFT JOIN i USING (run_id, data)
