-- Clean samples in each of the six look-back windows ending 2026-02-01.
-- Parts: samples
SELECT * FROM lookback
