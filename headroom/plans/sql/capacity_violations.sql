-- Every slot and resource whose placed demand exceeds capacity.
-- Parts: problems
SELECT * FROM (
  SELECT pool, slot_id, 'cpu' AS resource, cpu AS capacity, cpu_used AS demand, cpu - cpu_used AS penalty FROM load
  UNION ALL SELECT pool, slot_id, 'ram', ram, ram_used, ram - ram_used FROM load
  UNION ALL SELECT pool, slot_id, 'disk', disk, disk_used, disk - disk_used FROM load) WHERE demand > capacity
