-- Slots after the queued add_computer edits, new ids after the pool's largest.
-- Parts: problems
SELECT pool, slot_id, cpu, ram, disk, cost, NULL::BIGINT AS edit_id FROM slots
UNION ALL
SELECT e.pool, coalesce(m.top, -1) + row_number() OVER (PARTITION BY e.pool ORDER BY e.edited_at, e.edit_id),
       coalesce(e.cpu_power, 12), coalesce(e.memory, 32), coalesce(e.network_bandwidth, 12), coalesce(e.cost, 1400), e.edit_id
FROM edits e LEFT JOIN (SELECT pool, max(slot_id) AS top FROM slots GROUP BY pool) m ON m.pool = e.pool
WHERE e.action = 'add_computer'
