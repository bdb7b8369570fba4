-- Process tables found in log lines.
listed AS (
SELECT worker FROM agreed
)
tl AS (
  SELECT file_name, line_no, line,
         CASE WHEN ends_with(file_name, '-RAM.csv') THEN 'RAM' ELSE 'DISK' END AS counter,
         regexp_replace(string_split(file_name, '/')[-1], '-(RAM|DISK)[.]csv$', '') AS file_worker,
         string_split(line, ',') AS c
  FROM log_lines WHERE ends_with(file_name, '-RAM.csv') OR ends_with(file_name, '-DISK.csv')
)
lt AS (
  SELECT *, (CASE WHEN length(trim(c[1])) >= 2 AND starts_with(trim(c[1]), '"') AND ends_with(trim(c[1]), '"') THEN substr(trim(c[1]), 2, length(trim(c[1])) - 2) ELSE trim(c[1]) END) AS worker FROM tl WHERE file_worker IN (SELECT worker FROM listed)
)
cls AS (
  SELECT *, line_no = 1 OR coalesce(worker = 'worker', false) AS is_header,
         try_strptime((CASE WHEN length(trim(c[2])) >= 2 AND starts_with(trim(c[2]), '"') AND ends_with(trim(c[2]), '"') THEN substr(trim(c[2]), 2, length(trim(c[2])) - 2) ELSE trim(c[2]) END), '%m/%d/%Y %H:%M:%S.%g') AS ts, (CASE WHEN regexp_full_match((CASE WHEN length(trim(c[3])) >= 2 AND starts_with(trim(c[3]), '"') AND ends_with(trim(c[3]), '"') THEN substr(trim(c[3]), 2, length(trim(c[3])) - 2) ELSE trim(c[3]) END), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST((CASE WHEN length(trim(c[3])) >= 2 AND starts_with(trim(c[3]), '"') AND ends_with(trim(c[3]), '"') THEN substr(trim(c[3]), 2, length(trim(c[3])) - 2) ELSE trim(c[3]) END) AS DOUBLE) END) AS total FROM lt
)
ok AS (
  SELECT * FROM cls WHERE NOT is_header AND coalesce(length(worker), 0) > 0 AND ts IS NOT NULL AND total IS NOT NULL
)
headers AS (
  SELECT file_name, list_transform(c[4:], lambda x: (CASE WHEN length(trim(x)) >= 2 AND starts_with(trim(x), '"') AND ends_with(trim(x), '"') THEN substr(trim(x), 2, length(trim(x)) - 2) ELSE trim(x) END)) AS names FROM cls WHERE line_no = 1
)
long AS (
  SELECT o.file_name, o.line_no, o.worker, o.counter, o.ts, o.total, h.names[i] AS process, CAST(i AS INTEGER) AS position,
         (CASE WHEN regexp_full_match((CASE WHEN length(trim(o.c[i + 3])) >= 2 AND starts_with(trim(o.c[i + 3]), '"') AND ends_with(trim(o.c[i + 3]), '"') THEN substr(trim(o.c[i + 3]), 2, length(trim(o.c[i + 3])) - 2) ELSE trim(o.c[i + 3]) END), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST((CASE WHEN length(trim(o.c[i + 3])) >= 2 AND starts_with(trim(o.c[i + 3]), '"') AND ends_with(trim(o.c[i + 3]), '"') THEN substr(trim(o.c[i + 3]), 2, length(trim(o.c[i + 3])) - 2) ELSE trim(o.c[i + 3]) END) AS DOUBLE) END) AS value
  FROM ok o JOIN headers h USING (file_name), LATERAL (SELECT unnest(range(1, len(h.names) + 1)) AS i)
)
