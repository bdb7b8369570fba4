-- Demands after remove_computer edits; demands on removed slots become unplaced.
-- Parts: problems
SELECT d.pool, d.process_id, d.home_slot_id, CASE WHEN g.slot_id IS NULL THEN d.slot_id END AS slot_id, g.slot_id IS NOT NULL AS unplaced_by_edit
FROM demands d LEFT JOIN (SELECT DISTINCT pool, computer_id AS slot_id FROM edits WHERE action = 'remove_computer') g
  ON g.pool = d.pool AND g.slot_id = d.slot_id
