-- Capacity of each worker, counter and period: the total of its first sample.
-- Parts: usage
SELECT worker, counter, period, period_id, capacity, samples FROM cap
