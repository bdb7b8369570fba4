-- Typed worker inventory: valid rows, agreeing duplicates once, ids by name.
-- Parts: inventory
SELECT row_number() OVER (ORDER BY worker) AS worker_id, worker, cpu, ram, disk, cost, pool FROM agreed
