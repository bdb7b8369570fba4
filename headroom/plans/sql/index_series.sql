-- Training points: x numbers each look-back series in (ts, sample_id) order.
-- Parts: samples
SELECT * FROM points
