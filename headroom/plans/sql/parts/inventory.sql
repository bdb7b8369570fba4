-- The worker inventory, typed.
t AS (
  SELECT (CASE WHEN length(trim(name)) >= 2 AND starts_with(trim(name), '"') AND ends_with(trim(name), '"') THEN substr(trim(name), 2, length(trim(name)) - 2) ELSE trim(name) END) AS worker, (CASE WHEN regexp_full_match((CASE WHEN length(trim(cpu)) >= 2 AND starts_with(trim(cpu), '"') AND ends_with(trim(cpu), '"') THEN substr(trim(cpu), 2, length(trim(cpu)) - 2) ELSE trim(cpu) END), '^[+-]?[0-9]+$') THEN TRY_CAST((CASE WHEN length(trim(cpu)) >= 2 AND starts_with(trim(cpu), '"') AND ends_with(trim(cpu), '"') THEN substr(trim(cpu), 2, length(trim(cpu)) - 2) ELSE trim(cpu) END) AS BIGINT) END) AS cpu, (CASE WHEN regexp_full_match((CASE WHEN length(trim(ram)) >= 2 AND starts_with(trim(ram), '"') AND ends_with(trim(ram), '"') THEN substr(trim(ram), 2, length(trim(ram)) - 2) ELSE trim(ram) END), '^[+-]?[0-9]+$') THEN TRY_CAST((CASE WHEN length(trim(ram)) >= 2 AND starts_with(trim(ram), '"') AND ends_with(trim(ram), '"') THEN substr(trim(ram), 2, length(trim(ram)) - 2) ELSE trim(ram) END) AS BIGINT) END) AS ram,
         (CASE WHEN regexp_full_match((CASE WHEN length(trim(disk)) >= 2 AND starts_with(trim(disk), '"') AND ends_with(trim(disk), '"') THEN substr(trim(disk), 2, length(trim(disk)) - 2) ELSE trim(disk) END), '^[+-]?[0-9]+$') THEN TRY_CAST((CASE WHEN length(trim(disk)) >= 2 AND starts_with(trim(disk), '"') AND ends_with(trim(disk), '"') THEN substr(trim(disk), 2, length(trim(disk)) - 2) ELSE trim(disk) END) AS BIGINT) END) AS disk, (CASE WHEN regexp_full_match((CASE WHEN length(trim(cost)) >= 2 AND starts_with(trim(cost), '"') AND ends_with(trim(cost), '"') THEN substr(trim(cost), 2, length(trim(cost)) - 2) ELSE trim(cost) END), '^[+-]?[0-9]+$') THEN TRY_CAST((CASE WHEN length(trim(cost)) >= 2 AND starts_with(trim(cost), '"') AND ends_with(trim(cost), '"') THEN substr(trim(cost), 2, length(trim(cost)) - 2) ELSE trim(cost) END) AS BIGINT) END) AS cost, cluster AS pool
  FROM fleet_workers
)
v AS (
  SELECT * FROM t WHERE coalesce(length(worker), 0) > 0 AND cpu IS NOT NULL AND ram IS NOT NULL AND disk IS NOT NULL
)
agreed AS (
  SELECT worker, any_value(cpu) AS cpu, any_value(ram) AS ram, any_value(disk) AS disk, any_value(cost) AS cost,
         any_value(pool) AS pool
  FROM (SELECT DISTINCT * FROM v) GROUP BY worker HAVING count(*) = 1
)
workers AS (
SELECT row_number() OVER (ORDER BY worker) AS worker_id, worker, cpu, ram, disk, cost, pool FROM agreed
)
