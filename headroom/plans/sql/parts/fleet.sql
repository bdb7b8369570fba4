-- Slots and demands of the fleet.
slots AS (
  SELECT w.pool, 4 * w.worker_id + g.period_id AS slot_id, g.worker, g.period,
         CASE WHEN g.has_cpu THEN w.cpu ELSE 0 END AS cpu, CASE WHEN g.has_ram THEN w.ram ELSE 0 END AS ram,
         CASE WHEN g.has_disk THEN w.disk ELSE 0 END AS disk, coalesce(w.cost, 0) AS cost
  FROM (SELECT worker, period, any_value(period_id) AS period_id, bool_or(counter = 'CPU') AS has_cpu,
               bool_or(counter = 'RAM') AS has_ram, bool_or(counter = 'DISK') AS has_disk FROM p GROUP BY worker, period) g
  JOIN workers w USING (worker)
)
means AS (
  SELECT worker, counter, period, any_value(period_id) AS period_id, process, avg(value) AS mean_value FROM long GROUP BY worker, counter, period, process
)
d0 AS (
  SELECT w.pool, m.worker, m.period, m.process,
         coalesce(trunc(max(CASE WHEN m.counter = 'CPU' THEN m.mean_value END) * 0.01 * any_value(w.cpu)), 0)::BIGINT AS cpu,
         coalesce(trunc(max(CASE WHEN m.counter = 'RAM' THEN m.mean_value END) / 1e6), 0)::BIGINT AS ram,
         coalesce(trunc(max(CASE WHEN m.counter = 'DISK' THEN m.mean_value END) / 1e9), 0)::BIGINT AS disk,
         4 * any_value(w.worker_id) + any_value(m.period_id) AS home_slot_id
  FROM means m JOIN workers w USING (worker) GROUP BY w.pool, m.worker, m.period, m.process
)
demands AS (
  SELECT pool, row_number() OVER (PARTITION BY pool ORDER BY home_slot_id, process) AS process_id, worker, period, process,
         cpu, ram, disk, home_slot_id, home_slot_id AS slot_id FROM d0
)
