-- Slots ordered by strength, then cost descending, then id, per pool.
-- Parts: problems
SELECT pool, slot_id, cpu * ram * disk AS strength, row_number() OVER (PARTITION BY pool ORDER BY cpu * ram * disk, cost DESC, slot_id) AS rank FROM slots
