-- One 'Process <id> -> Computer <id>' line per demand.
-- Parts: problems
SELECT pool, process_id, '  Process ' || process_id || ' -> ' || CASE WHEN slot_id IS NULL THEN 'null' ELSE 'Computer ' || slot_id END AS line FROM demands
