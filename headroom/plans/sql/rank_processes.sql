-- Processes ordered by difficulty cpu*ram*disk, then id, per pool.
-- Parts: problems
SELECT pool, process_id, cpu * ram * disk AS difficulty, row_number() OVER (PARTITION BY pool ORDER BY cpu * ram * disk, process_id) AS rank FROM demands
