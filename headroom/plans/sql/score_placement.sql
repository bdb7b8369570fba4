-- Hard and soft score and unplaced count per pool.
-- Parts: problems
SELECT p.pool, coalesce(h.hard, 0)::BIGINT AS hard, coalesce(h.soft, 0)::BIGINT AS soft, coalesce(u.n, 0)::BIGINT AS unplaced
FROM pools p
LEFT JOIN (SELECT pool, sum(least(0, cpu - cpu_used) + least(0, ram - ram_used) + least(0, disk - disk_used)) AS hard,
                  -sum(CASE WHEN processes > 0 THEN cost ELSE 0 END) AS soft FROM load GROUP BY pool) h ON h.pool = p.pool
LEFT JOIN (SELECT pool, n FROM used WHERE slot_id IS NULL) u ON u.pool = p.pool
