-- Slots hosting at least one process and their summed cost, per pool.
-- Parts: problems
SELECT p.pool, coalesce(c.k, 0)::BIGINT AS slots_in_use, coalesce(c.cost, 0)::BIGINT AS cost
FROM pools p LEFT JOIN (SELECT pool, count(*) AS k, sum(cost) AS cost FROM load WHERE processes > 0 GROUP BY pool) c ON c.pool = p.pool
