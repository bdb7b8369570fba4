-- Rejected counter samples with the first failing rule.
-- Parts: samples
r AS (
  SELECT *, CASE WHEN w IS NULL OR w = '' THEN 'no_worker' WHEN ts IS NULL THEN 'no_ts'
                 WHEN used IS NULL THEN 'no_used' END AS reason
  FROM norm
)
SELECT sample_id, any_value(worker) AS worker, any_value(counter) AS counter, any_value(ts) AS ts,
       any_value(used) AS used, any_value(reason) AS reason
FROM r WHERE reason IS NOT NULL GROUP BY sample_id
