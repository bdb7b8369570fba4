-- Clean counter samples, look-backs, their moments and fits.
norm AS (
  SELECT *, trim(CASE WHEN length(trim(worker)) >= 2 AND starts_with(trim(worker), '"') AND ends_with(trim(worker), '"')
                      THEN substr(trim(worker), 2, length(trim(worker)) - 2) ELSE trim(worker) END) AS w
  FROM counter_samples
)
clean AS (
  SELECT sample_id, any_value(w) AS worker, any_value(counter) AS counter, any_value(ts) AS ts, any_value(used) AS used
  FROM norm WHERE w IS NOT NULL AND w <> '' AND ts IS NOT NULL AND used IS NOT NULL GROUP BY sample_id
)
cuts AS (
  SELECT * FROM (VALUES
    ('Y', TIMESTAMP '2026-02-01 00:00:00' - INTERVAL 1 YEAR),
    ('Q', TIMESTAMP '2026-02-01 00:00:00' - INTERVAL 3 MONTH),
    ('M', TIMESTAMP '2026-02-01 00:00:00' - INTERVAL 1 MONTH),
    ('F', TIMESTAMP '2026-02-01 00:00:00' - INTERVAL 14 DAY),
    ('W', TIMESTAMP '2026-02-01 00:00:00' - INTERVAL 7 DAY),
    ('D', TIMESTAMP '2026-02-01 00:00:00' - INTERVAL 1 DAY)) AS t(flag, cutoff)
)
lookback AS (
  SELECT c.worker, c.counter, k.flag, c.sample_id, c.ts, c.used FROM clean c JOIN cuts k ON c.ts > k.cutoff
)
points AS (
  SELECT worker, counter, flag, sample_id,
         row_number() OVER (PARTITION BY worker, counter, flag ORDER BY ts, sample_id) - 1 AS x, used AS y
  FROM lookback
)
moments AS (
  SELECT worker, counter, flag, count(*) AS n, avg(x::DOUBLE * x) AS a, avg(x::DOUBLE * y) AS b FROM points GROUP BY ALL
)
settings AS (
  SELECT p.worker, p.counter,
         CASE WHEN o.counter IS NOT NULL THEN o.capacity ELSE d.capacity END AS capacity,
         CASE WHEN o.counter IS NOT NULL THEN o.threshold_pct ELSE d.threshold_pct END AS threshold_pct,
         CASE WHEN o.counter IS NOT NULL THEN o.step_size ELSE d.step_size END AS step_size,
         o.counter IS NOT NULL AS overridden
  FROM (SELECT DISTINCT worker, counter FROM clean) p
  LEFT JOIN (SELECT counter, worker, arg_min(capacity, (threshold_pct * capacity, capacity, threshold_pct, step_size)) AS capacity,
                    arg_min(threshold_pct, (threshold_pct * capacity, capacity, threshold_pct, step_size)) AS threshold_pct,
                    arg_min(step_size, (threshold_pct * capacity, capacity, threshold_pct, step_size)) AS step_size
             FROM counter_settings WHERE worker IS NOT NULL GROUP BY counter, worker) o
         ON o.counter = p.counter AND o.worker = p.worker
  LEFT JOIN (SELECT counter, arg_min(capacity, (threshold_pct * capacity, capacity, threshold_pct, step_size)) AS capacity,
                    arg_min(threshold_pct, (threshold_pct * capacity, capacity, threshold_pct, step_size)) AS threshold_pct,
                    arg_min(step_size, (threshold_pct * capacity, capacity, threshold_pct, step_size)) AS step_size
             FROM counter_settings WHERE worker IS NULL GROUP BY counter) d ON d.counter = p.counter
)
ridge AS (
  SELECT worker, counter, flag, n,
         CASE WHEN a = 0 THEN 0.0 ELSE 2 * b / (2 * a + 100) END AS slope
  FROM moments
)
models AS (
  SELECT worker, counter, flag, 'linear' AS algo, n, CASE WHEN a = 0 THEN 0.0 ELSE b / a END AS slope FROM moments
  UNION ALL SELECT worker, counter, flag, 'ridge', n, CASE WHEN a = 0 THEN 0.0 ELSE 2 * b / (2 * a + 100) END FROM moments
  UNION ALL SELECT worker, counter, flag, 'lasso', n, CASE WHEN a = 0 THEN 0.0 ELSE sign(b) * greatest(0.0, 2 * abs(b) - 100) / (2 * a) END FROM moments
)
errors AS (
  SELECT m.worker, m.counter, m.flag, m.algo, any_value(m.n) AS n, sqrt(sum(power(m.slope * p.x - p.y, 2)) / any_value(m.n)) AS rmse
  FROM models m JOIN points p USING (worker, counter, flag) GROUP BY m.worker, m.counter, m.flag, m.algo
)
pred AS (
SELECT worker, counter, flag, max(slope * x) AS max_prediction
           FROM ridge, LATERAL (SELECT unnest(range(n, 2 * n + 1)) AS x) GROUP BY ALL
)
verdicts AS (
SELECT p.worker, p.counter, p.flag, p.max_prediction, s.threshold_pct * s.capacity / 100 AS "limit",
       coalesce(p.max_prediction > s.threshold_pct * s.capacity / 100, false) AS crossed
FROM pred p LEFT JOIN settings s USING (worker, counter)
)
pred2 AS (
SELECT worker, counter, flag, x, slope * x AS prediction FROM ridge, LATERAL (SELECT unnest(range(n, 2 * n + 1)) AS x)
)
