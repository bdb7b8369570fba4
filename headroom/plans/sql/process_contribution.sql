-- Mean per-sample share of every process in every overloaded group.
-- Parts: usage
SELECT * FROM contrib
