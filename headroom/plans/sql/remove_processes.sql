-- Demands left after remove_process edits.
-- Parts: problems
SELECT * FROM demands d WHERE NOT EXISTS (SELECT 1 FROM edits e WHERE e.action = 'remove_process' AND e.pool = d.pool AND e.process_id = d.process_id)
