-- Process samples by part of the day: capacity, overload and shares.
s AS (
  SELECT sample_id, any_value(worker) AS worker, any_value(counter) AS counter, any_value(ts) AS ts,
         any_value(total) AS total, any_value(processes) AS processes
  FROM process_samples GROUP BY sample_id
)
p AS (
  SELECT *, CAST(((hour(ts) + 20) % 24) // 6 AS INTEGER) AS period_id,
         ['mor', 'day', 'eve', 'nig'][((hour(ts) + 20) % 24) // 6 + 1] AS period
  FROM s
)
long AS (
  SELECT p.sample_id, p.worker, p.counter, p.ts, p.total, p.period, p.period_id,
         u.e.process AS process, CAST(u.i AS INTEGER) AS position, u.e.value AS value
  FROM p, LATERAL (SELECT unnest(p.processes) AS e, generate_subscripts(p.processes, 1) AS i) u
)
cap AS (
  SELECT worker, counter, period, any_value(period_id) AS period_id,
         arg_min(total, (ts, sample_id)) AS capacity, count(*) AS samples
  FROM p GROUP BY ALL
)
sums AS (
  SELECT p.sample_id, coalesce((SELECT sum(coalesce(e.value, 0.0)) FROM (SELECT unnest(p.processes) AS e)), 0.0) AS load
  FROM p
)
load AS (
  SELECT p.sample_id, p.worker, p.counter, p.period, p.ts, sums.load, cap.capacity,
         sums.load > 0.6 * cap.capacity AS flagged
  FROM p JOIN sums USING (sample_id) JOIN cap USING (worker, counter, period)
)
rate AS (
  SELECT worker, counter, period, count(*) AS samples, count(*) FILTER (WHERE flagged) AS flagged,
         100.0::DOUBLE * count(*) FILTER (WHERE flagged) / count(*) AS rate
  FROM load GROUP BY ALL
)
over AS (
  SELECT * FROM rate WHERE 100 * flagged > 60 * samples
)
share AS (
  SELECT l.*, CASE WHEN l.value IS NULL OR sums.load = 0 THEN NULL ELSE l.value / sums.load END AS share
  FROM long l JOIN sums USING (sample_id)
)
contrib AS (
  SELECT worker, counter, period, process, min(position) AS position, avg(share) AS contribution
  FROM share SEMI JOIN over USING (worker, counter, period) GROUP BY ALL
)
report AS (
  SELECT c.worker, c.counter, c.period, o.rate, c.process, c.position, c.contribution
  FROM contrib c JOIN over o USING (worker, counter, period)
)
