-- Rows one run appends to the contribution history.
-- Parts: usage
SELECT worker, counter, TIMESTAMP '2026-02-01 00:00:00' AS run_time, period, process, contribution FROM report
