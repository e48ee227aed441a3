-- The delivery audit of transactional map runs counting committed output only.
WITH inp AS ({{input_records}}),
po AS ({{parsed_output}}),
cb AS (SELECT DISTINCT run_id, batch_id FROM batch_commits),
outp AS (SELECT po.* FROM po JOIN cb USING (run_id, batch_id)),
ar AS (SELECT run_id FROM runs WHERE operator = 'map' AND transactional AND run_id IN (SELECT run_id FROM input_log)),
audit AS ({{delivery_audit}})
SELECT audit.*, (SELECT count(*) FROM po WHERE po.run_id = audit.run_id
                 AND NOT EXISTS (SELECT 1 FROM cb WHERE cb.run_id = po.run_id AND cb.batch_id = po.batch_id)) AS uncommitted_rows
FROM audit
