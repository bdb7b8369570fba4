-- Each process sample with its part of the day.
-- Parts: usage
SELECT sample_id, worker, counter, ts, period, period_id FROM p
