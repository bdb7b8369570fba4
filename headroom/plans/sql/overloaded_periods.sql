-- Groups with more than 60% of samples above the level.
-- Parts: usage
SELECT * FROM over
