-- Demands after the queued add_process edits, unplaced, new ids after the pool's largest.
-- Parts: problems
SELECT pool, process_id, cpu, ram, disk, home_slot_id, slot_id, NULL::BIGINT AS edit_id FROM demands
UNION ALL
SELECT e.pool, coalesce(m.top, -1) + row_number() OVER (PARTITION BY e.pool ORDER BY e.edited_at, e.edit_id),
       coalesce(e.cpu_power, 3), coalesce(e.memory, 8), coalesce(e.network_bandwidth, 3), NULL::BIGINT, NULL::BIGINT, e.edit_id
FROM edits e LEFT JOIN (SELECT pool, max(process_id) AS top FROM demands GROUP BY pool) m ON m.pool = e.pool
WHERE e.action = 'add_process'
