-- Overloaded groups with their rate and every process's contribution.
-- Parts: usage
SELECT * FROM report
