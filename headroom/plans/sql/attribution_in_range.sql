-- Attribution report over the samples of the last month only.
-- Parts: usage
s AS (
  SELECT sample_id, any_value(worker) AS worker, any_value(counter) AS counter, any_value(ts) AS ts,
         any_value(total) AS total, any_value(processes) AS processes
  FROM process_samples GROUP BY sample_id HAVING any_value(ts) > TIMESTAMP '2026-02-01 00:00:00' - INTERVAL 1 MONTH
)
SELECT * FROM report
