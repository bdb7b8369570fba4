-- One row per sample and process with its 1-based position.
-- Parts: usage
SELECT sample_id, worker, counter, ts, total, process, position, value FROM long
