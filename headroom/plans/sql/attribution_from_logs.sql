-- Attribution report from process tables read as text: a sample is one data line.
WITH t AS (
  SELECT (CASE WHEN length(trim(name)) >= 2 AND starts_with(trim(name), '"') AND ends_with(trim(name), '"') THEN substr(trim(name), 2, length(trim(name)) - 2) ELSE trim(name) END) AS worker, (CASE WHEN regexp_full_match((CASE WHEN length(trim(cpu)) >= 2 AND starts_with(trim(cpu), '"') AND ends_with(trim(cpu), '"') THEN substr(trim(cpu), 2, length(trim(cpu)) - 2) ELSE trim(cpu) END), '^[+-]?[0-9]+$') THEN TRY_CAST((CASE WHEN length(trim(cpu)) >= 2 AND starts_with(trim(cpu), '"') AND ends_with(trim(cpu), '"') THEN substr(trim(cpu), 2, length(trim(cpu)) - 2) ELSE trim(cpu) END) AS BIGINT) END) AS cpu, (CASE WHEN regexp_full_match((CASE WHEN length(trim(ram)) >= 2 AND starts_with(trim(ram), '"') AND ends_with(trim(ram), '"') THEN substr(trim(ram), 2, length(trim(ram)) - 2) ELSE trim(ram) END), '^[+-]?[0-9]+$') THEN TRY_CAST((CASE WHEN length(trim(ram)) >= 2 AND starts_with(trim(ram), '"') AND ends_with(trim(ram), '"') THEN substr(trim(ram), 2, length(trim(ram)) - 2) ELSE trim(ram) END) AS BIGINT) END) AS ram,
         (CASE WHEN regexp_full_match((CASE WHEN length(trim(disk)) >= 2 AND starts_with(trim(disk), '"') AND ends_with(trim(disk), '"') THEN substr(trim(disk), 2, length(trim(disk)) - 2) ELSE trim(disk) END), '^[+-]?[0-9]+$') THEN TRY_CAST((CASE WHEN length(trim(disk)) >= 2 AND starts_with(trim(disk), '"') AND ends_with(trim(disk), '"') THEN substr(trim(disk), 2, length(trim(disk)) - 2) ELSE trim(disk) END) AS BIGINT) END) AS disk, (CASE WHEN regexp_full_match((CASE WHEN length(trim(cost)) >= 2 AND starts_with(trim(cost), '"') AND ends_with(trim(cost), '"') THEN substr(trim(cost), 2, length(trim(cost)) - 2) ELSE trim(cost) END), '^[+-]?[0-9]+$') THEN TRY_CAST((CASE WHEN length(trim(cost)) >= 2 AND starts_with(trim(cost), '"') AND ends_with(trim(cost), '"') THEN substr(trim(cost), 2, length(trim(cost)) - 2) ELSE trim(cost) END) AS BIGINT) END) AS cost, cluster AS pool
  FROM fleet_workers
), v AS (
  SELECT * FROM t WHERE coalesce(length(worker), 0) > 0 AND cpu IS NOT NULL AND ram IS NOT NULL AND disk IS NOT NULL
), agreed AS (
  SELECT worker, any_value(cpu) AS cpu, any_value(ram) AS ram, any_value(disk) AS disk, any_value(cost) AS cost,
         any_value(pool) AS pool
  FROM (SELECT DISTINCT * FROM v) GROUP BY worker HAVING count(*) = 1
), listed AS (SELECT worker FROM agreed),
tl AS (
  SELECT file_name, line_no, line,
         CASE WHEN ends_with(file_name, '-RAM.csv') THEN 'RAM' ELSE 'DISK' END AS counter,
         regexp_replace(string_split(file_name, '/')[-1], '-(RAM|DISK)[.]csv$', '') AS file_worker,
         string_split(line, ',') AS c
  FROM log_lines WHERE ends_with(file_name, '-RAM.csv') OR ends_with(file_name, '-DISK.csv')
), lt AS (
  SELECT *, (CASE WHEN length(trim(c[1])) >= 2 AND starts_with(trim(c[1]), '"') AND ends_with(trim(c[1]), '"') THEN substr(trim(c[1]), 2, length(trim(c[1])) - 2) ELSE trim(c[1]) END) AS worker FROM tl WHERE file_worker IN (SELECT worker FROM listed)
), cls AS (
  SELECT *, line_no = 1 OR coalesce(worker = 'worker', false) AS is_header,
         try_strptime((CASE WHEN length(trim(c[2])) >= 2 AND starts_with(trim(c[2]), '"') AND ends_with(trim(c[2]), '"') THEN substr(trim(c[2]), 2, length(trim(c[2])) - 2) ELSE trim(c[2]) END), '%m/%d/%Y %H:%M:%S.%g') AS ts, (CASE WHEN regexp_full_match((CASE WHEN length(trim(c[3])) >= 2 AND starts_with(trim(c[3]), '"') AND ends_with(trim(c[3]), '"') THEN substr(trim(c[3]), 2, length(trim(c[3])) - 2) ELSE trim(c[3]) END), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST((CASE WHEN length(trim(c[3])) >= 2 AND starts_with(trim(c[3]), '"') AND ends_with(trim(c[3]), '"') THEN substr(trim(c[3]), 2, length(trim(c[3])) - 2) ELSE trim(c[3]) END) AS DOUBLE) END) AS total FROM lt
), ok AS (
  SELECT * FROM cls WHERE NOT is_header AND coalesce(length(worker), 0) > 0 AND ts IS NOT NULL AND total IS NOT NULL
), headers AS (
  SELECT file_name, list_transform(c[4:], lambda x: (CASE WHEN length(trim(x)) >= 2 AND starts_with(trim(x), '"') AND ends_with(trim(x), '"') THEN substr(trim(x), 2, length(trim(x)) - 2) ELSE trim(x) END)) AS names FROM cls WHERE line_no = 1
), long AS (
  SELECT o.file_name, o.line_no, o.worker, o.counter, o.ts, o.total, h.names[i] AS process, CAST(i AS INTEGER) AS position,
         (CASE WHEN regexp_full_match((CASE WHEN length(trim(o.c[i + 3])) >= 2 AND starts_with(trim(o.c[i + 3]), '"') AND ends_with(trim(o.c[i + 3]), '"') THEN substr(trim(o.c[i + 3]), 2, length(trim(o.c[i + 3])) - 2) ELSE trim(o.c[i + 3]) END), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST((CASE WHEN length(trim(o.c[i + 3])) >= 2 AND starts_with(trim(o.c[i + 3]), '"') AND ends_with(trim(o.c[i + 3]), '"') THEN substr(trim(o.c[i + 3]), 2, length(trim(o.c[i + 3])) - 2) ELSE trim(o.c[i + 3]) END) AS DOUBLE) END) AS value
  FROM ok o JOIN headers h USING (file_name), LATERAL (SELECT unnest(range(1, len(h.names) + 1)) AS i)
)
, s AS (
  SELECT struct_pack(f := file_name, l := line_no) AS sample_id, any_value(worker) AS worker, any_value(counter) AS counter,
         any_value(ts) AS ts, any_value(total) AS total,
         list(struct_pack(process := process, value := value) ORDER BY position) AS processes
  FROM long GROUP BY file_name, line_no
), p AS (
  SELECT *, CAST(((hour(ts) + 20) % 24) // 6 AS INTEGER) AS period_id,
         ['mor', 'day', 'eve', 'nig'][((hour(ts) + 20) % 24) // 6 + 1] AS period
  FROM s
), plong AS (
  SELECT p.sample_id, p.worker, p.counter, p.ts, p.total, p.period, p.period_id,
         u.e.process AS process, CAST(u.i AS INTEGER) AS position, u.e.value AS value
  FROM p, LATERAL (SELECT unnest(p.processes) AS e, generate_subscripts(p.processes, 1) AS i) u
), cap AS (
  SELECT worker, counter, period, any_value(period_id) AS period_id,
         arg_min(total, (ts, sample_id)) AS capacity, count(*) AS samples
  FROM p GROUP BY ALL
), sums AS (
  SELECT p.sample_id, coalesce((SELECT sum(coalesce(e.value, 0.0)) FROM (SELECT unnest(p.processes) AS e)), 0.0) AS load
  FROM p
), load AS (
  SELECT p.sample_id, p.worker, p.counter, p.period, p.ts, sums.load, cap.capacity,
         sums.load > 0.6 * cap.capacity AS flagged
  FROM p JOIN sums USING (sample_id) JOIN cap USING (worker, counter, period)
), rate AS (
  SELECT worker, counter, period, count(*) AS samples, count(*) FILTER (WHERE flagged) AS flagged,
         100.0::DOUBLE * count(*) FILTER (WHERE flagged) / count(*) AS rate
  FROM load GROUP BY ALL
), over AS (
  SELECT * FROM rate WHERE 100 * flagged > 60 * samples
), share AS (
  SELECT l.*, CASE WHEN l.value IS NULL OR sums.load = 0 THEN NULL ELSE l.value / sums.load END AS share
  FROM plong l JOIN sums USING (sample_id)
), contrib AS (
  SELECT worker, counter, period, process, min(position) AS position, avg(share) AS contribution
  FROM share SEMI JOIN over USING (worker, counter, period) GROUP BY ALL
), report AS (
  SELECT c.worker, c.counter, c.period, o.rate, c.process, c.position, c.contribution
  FROM contrib c JOIN over o USING (worker, counter, period)
)
SELECT * FROM report
