-- Per slot: used, free, process count and flags; plus an unplaced row per pool.
-- Parts: problems
SELECT pool, slot_id, cpu, ram, disk, cpu_used, ram_used, disk_used, cpu - cpu_used AS cpu_free, ram - ram_used AS ram_free, disk - disk_used AS disk_free, processes, processes > 0 AS in_use, (cpu - cpu_used < 0 OR ram - ram_used < 0 OR disk - disk_used < 0) AS over FROM load
UNION ALL
SELECT p.pool, NULL::BIGINT, 0::BIGINT, 0::BIGINT, 0::BIGINT, coalesce(u.cu, 0)::BIGINT, coalesce(u.ru, 0)::BIGINT, coalesce(u.du, 0)::BIGINT, -coalesce(u.cu, 0)::BIGINT, -coalesce(u.ru, 0)::BIGINT, -coalesce(u.du, 0)::BIGINT, coalesce(u.n, 0)::BIGINT, coalesce(u.n, 0) > 0, false
FROM pools p LEFT JOIN (SELECT * FROM used WHERE slot_id IS NULL) u ON u.pool = p.pool
