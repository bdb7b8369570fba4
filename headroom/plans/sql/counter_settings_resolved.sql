-- Capacity, threshold and step per (worker, counter) series; worker rows override defaults.
-- Parts: samples
SELECT * FROM settings
