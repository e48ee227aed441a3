-- Lost, duplicated and unexpected ids of every map run with input rows.
WITH inp AS ({{input_records}}),
outp AS ({{parsed_output}}),
ar AS (SELECT run_id FROM runs WHERE operator = 'map' AND run_id IN (SELECT run_id FROM input_log))
{{delivery_audit}}
