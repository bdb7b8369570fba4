-- Percentage of samples above 60% of capacity per worker, counter and period.
-- Parts: usage
SELECT * FROM rate
