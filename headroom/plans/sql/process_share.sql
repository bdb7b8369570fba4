-- Each process's share of its sample's summed usage.
-- Parts: usage
SELECT sample_id, worker, counter, ts, process, position, share FROM share
