SELECT r.run_id, coalesce(sum(i.c), 0)::BIGINT AS input_rows, coalesce(sum(o.c), 0)::BIGINT AS output_rows,
       count(*) FILTER (WHERE i.c IS NOT NULL AND o.c IS NULL) AS lost,
       count(*) FILTER (WHERE o.c > 1) AS duplicated,
       (coalesce(sum(o.c), 0) - count(o.c))::BIGINT AS extra_copies,
       count(*) FILTER (WHERE o.c IS NOT NULL AND i.c IS NULL) AS unexpected
FROM ar r
JOIN (SELECT coalesce(i.run_id, o.run_id) AS run_id, i.c AS ic, o.c AS oc
      FROM (SELECT run_id, data, count(*) AS c FROM inp GROUP BY ALL) i
      FULL OUTER JOIN (SELECT run_id, data, count(*) AS c FROM outp GROUP BY ALL) o USING (run_id, data)) j USING (run_id),
LATERAL (SELECT j.ic AS c) i, LATERAL (SELECT j.oc AS c) o
GROUP BY r.run_id
