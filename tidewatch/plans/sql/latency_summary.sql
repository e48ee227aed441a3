-- Mean, median and p99 latency per run and one-second bucket, truncated.
WITH p AS ({{parsed_output}}),
l AS (SELECT run_id, output_ts - output_ts % 1000 AS bucket_start, output_ts - input_ts AS latency FROM p),
-- positions and interpolated values in whole numbers, so that nothing exact is truncated
s AS (SELECT run_id, bucket_start, count(*) AS n, trunc(avg(latency))::BIGINT AS mean, list_sort(list(latency)) AS v
      FROM l GROUP BY ALL)
SELECT run_id, bucket_start, n AS rows, mean AS latency_mean,
       ((v[(n - 1) * 1 // 2 + 1] * 2 + (v[((n - 1) * 1 + 1) // 2 + 1] - v[(n - 1) * 1 // 2 + 1]) * ((n - 1) * 1 % 2)) // 2)::BIGINT AS latency_median,
       ((v[(n - 1) * 99 // 100 + 1] * 100 + (v[((n - 1) * 99 + 99) // 100 + 1] - v[(n - 1) * 99 // 100 + 1]) * ((n - 1) * 99 % 100)) // 100)::BIGINT AS latency_p99
FROM s
