-- Score of every pool with each demand on its home slot.
-- Parts: inventory, usage, fleet
used AS (
SELECT pool, slot_id, sum(cpu) AS cu, sum(ram) AS ru, sum(disk) AS du, count(*) AS n FROM demands GROUP BY ALL
)
SELECT s.pool,
       sum(least(0, s.cpu - coalesce(u.cu, 0)) + least(0, s.ram - coalesce(u.ru, 0)) + least(0, s.disk - coalesce(u.du, 0)))::BIGINT AS hard,
       (-sum(CASE WHEN coalesce(u.n, 0) > 0 THEN s.cost ELSE 0 END))::BIGINT AS soft,
       count(*) AS slots, sum(coalesce(u.n, 0))::BIGINT AS demands,
       count(*) FILTER (WHERE s.cpu < coalesce(u.cu, 0) OR s.ram < coalesce(u.ru, 0) OR s.disk < coalesce(u.du, 0)) AS overloaded_slots
FROM slots s LEFT JOIN used u USING (pool, slot_id) GROUP BY s.pool
