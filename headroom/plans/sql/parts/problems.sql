-- Placement problems as slots and demands, with the load of each slot.
slots AS (
  SELECT problem_file AS pool, c.id AS slot_id, c.cpu_power AS cpu, c.memory AS ram, c.network_bandwidth AS disk, c.cost AS cost
  FROM placement_problems, LATERAL (SELECT unnest(computer_list) AS c)
)
demands AS (
  SELECT problem_file AS pool, p.id AS process_id, p.required_cpu_power AS cpu, p.required_memory AS ram,
         p.required_network_bandwidth AS disk,
         CASE WHEN list_contains(list_transform(computer_list, lambda c: c.id), p.computer_id) THEN p.computer_id END AS home_slot_id,
         CASE WHEN list_contains(list_transform(computer_list, lambda c: c.id), p.computer_id) THEN p.computer_id END AS slot_id
  FROM placement_problems, LATERAL (SELECT unnest(process_list) AS p)
)
used AS (
  SELECT pool, slot_id, sum(cpu) AS cu, sum(ram) AS ru, sum(disk) AS du, count(*) AS n FROM demands GROUP BY ALL
)
load AS (
  SELECT s.pool, s.slot_id, s.cpu, s.ram, s.disk, coalesce(u.cu, 0)::BIGINT AS cpu_used, coalesce(u.ru, 0)::BIGINT AS ram_used,
         coalesce(u.du, 0)::BIGINT AS disk_used, s.cost, coalesce(u.n, 0)::BIGINT AS processes
  FROM slots s LEFT JOIN used u ON u.pool = s.pool AND u.slot_id = s.slot_id
)
pools AS (
SELECT pool FROM slots UNION SELECT pool FROM demands
)
edits AS (
SELECT problem_file AS pool, * EXCLUDE (problem_file) FROM fleet_edits WHERE problem_file IN (SELECT problem_file FROM placement_problems)
)
