-- One slot per computer of every placement problem.
SELECT problem_file AS pool, c.id AS slot_id, c.cpu_power AS cpu, c.memory AS ram, c.network_bandwidth AS disk, c.cost AS cost
FROM placement_problems, LATERAL (SELECT unnest(computer_list) AS c)
