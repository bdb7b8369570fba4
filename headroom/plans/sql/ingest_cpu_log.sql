-- CPU counter-log lines parsed into observed samples.
l AS (
SELECT file_name, line_no, line, string_split(line, ',') AS f FROM log_lines WHERE ends_with(file_name, '/cpu.csv')
)
p AS (
SELECT file_name, line_no, len(f) AS k, (CASE WHEN length(trim(f[1])) >= 2 AND starts_with(trim(f[1]), '"') AND ends_with(trim(f[1]), '"') THEN substr(trim(f[1]), 2, length(trim(f[1])) - 2) ELSE trim(f[1]) END) AS worker, try_strptime((CASE WHEN length(trim(f[2])) >= 2 AND starts_with(trim(f[2]), '"') AND ends_with(trim(f[2]), '"') THEN substr(trim(f[2]), 2, length(trim(f[2])) - 2) ELSE trim(f[2]) END), '%m/%d/%Y %H:%M:%S.%g') AS ts, (CASE WHEN regexp_full_match((CASE WHEN length(trim(f[3])) >= 2 AND starts_with(trim(f[3]), '"') AND ends_with(trim(f[3]), '"') THEN substr(trim(f[3]), 2, length(trim(f[3])) - 2) ELSE trim(f[3]) END), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST((CASE WHEN length(trim(f[3])) >= 2 AND starts_with(trim(f[3]), '"') AND ends_with(trim(f[3]), '"') THEN substr(trim(f[3]), 2, length(trim(f[3])) - 2) ELSE trim(f[3]) END) AS DOUBLE) END) AS used FROM l
)
SELECT file_name, line_no, worker, 'CPU' AS counter, ts, 100.0::DOUBLE AS total, used, 100.0::DOUBLE - used AS available, 'R' AS flag
FROM p WHERE k >= 3 AND coalesce(length(worker), 0) > 0 AND ts IS NOT NULL AND used IS NOT NULL
