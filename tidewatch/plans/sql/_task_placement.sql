SELECT run_id, (v.i - 1)::INTEGER AS depth, (t.j - 1)::INTEGER AS subtask, v.vx.id AS vertex_id, v.vx.name AS vertex_name,
       split_part(v.vx.taskmanagers[t.j].host, ':', 1) AS host,
       ((v.i - 1) * v.p + (t.j - 1))::INTEGER AS position, listing_ts
FROM (
  SELECT run_id, listing_ts, i, j.vertices[i] AS vx, len(j.vertices[1].taskmanagers) AS p
  FROM (
    SELECT run_id, listing_ts, json_transform(body, '{"vertices":[{"id":"VARCHAR","name":"VARCHAR","taskmanagers":[{"host":"VARCHAR"}]}]}') AS j
    FROM (SELECT run_id, arg_min(body, seq) AS body, arg_min(ts, seq) AS listing_ts
          FROM (SELECT DISTINCT * FROM job_polls) WHERE body IS NOT NULL GROUP BY run_id)
  ), LATERAL (SELECT unnest(range(1, len(j.vertices) + 1)) AS i)
) v, LATERAL (SELECT unnest(range(1, len(v.vx.taskmanagers) + 1)) AS j) t
