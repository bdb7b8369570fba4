-- Per sample: summed usage, period capacity and whether it exceeds 60% of it.
-- Parts: usage
SELECT * FROM load
