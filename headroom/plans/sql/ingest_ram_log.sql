-- RAM counter-log lines: used is the sum of the seven process values, free is 8e9 minus used.
l AS (
SELECT file_name, line_no, line, string_split(line, ',') AS f FROM log_lines WHERE ends_with(file_name, '/RAM.csv')
)
p AS (
SELECT file_name, line_no, len(f) AS k, (CASE WHEN length(trim(f[1])) >= 2 AND starts_with(trim(f[1]), '"') AND ends_with(trim(f[1]), '"') THEN substr(trim(f[1]), 2, length(trim(f[1])) - 2) ELSE trim(f[1]) END) AS worker, try_strptime((CASE WHEN length(trim(f[2])) >= 2 AND starts_with(trim(f[2]), '"') AND ends_with(trim(f[2]), '"') THEN substr(trim(f[2]), 2, length(trim(f[2])) - 2) ELSE trim(f[2]) END), '%m/%d/%Y %H:%M:%S.%g') AS ts, (CASE WHEN regexp_full_match((CASE WHEN length(trim(f[3])) >= 2 AND starts_with(trim(f[3]), '"') AND ends_with(trim(f[3]), '"') THEN substr(trim(f[3]), 2, length(trim(f[3])) - 2) ELSE trim(f[3]) END), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST((CASE WHEN length(trim(f[3])) >= 2 AND starts_with(trim(f[3]), '"') AND ends_with(trim(f[3]), '"') THEN substr(trim(f[3]), 2, length(trim(f[3])) - 2) ELSE trim(f[3]) END) AS DOUBLE) END) AS n3, (CASE WHEN regexp_full_match((CASE WHEN length(trim(f[4])) >= 2 AND starts_with(trim(f[4]), '"') AND ends_with(trim(f[4]), '"') THEN substr(trim(f[4]), 2, length(trim(f[4])) - 2) ELSE trim(f[4]) END), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST((CASE WHEN length(trim(f[4])) >= 2 AND starts_with(trim(f[4]), '"') AND ends_with(trim(f[4]), '"') THEN substr(trim(f[4]), 2, length(trim(f[4])) - 2) ELSE trim(f[4]) END) AS DOUBLE) END) AS n4, (CASE WHEN regexp_full_match((CASE WHEN length(trim(f[5])) >= 2 AND starts_with(trim(f[5]), '"') AND ends_with(trim(f[5]), '"') THEN substr(trim(f[5]), 2, length(trim(f[5])) - 2) ELSE trim(f[5]) END), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST((CASE WHEN length(trim(f[5])) >= 2 AND starts_with(trim(f[5]), '"') AND ends_with(trim(f[5]), '"') THEN substr(trim(f[5]), 2, length(trim(f[5])) - 2) ELSE trim(f[5]) END) AS DOUBLE) END) AS n5, (CASE WHEN regexp_full_match((CASE WHEN length(trim(f[6])) >= 2 AND starts_with(trim(f[6]), '"') AND ends_with(trim(f[6]), '"') THEN substr(trim(f[6]), 2, length(trim(f[6])) - 2) ELSE trim(f[6]) END), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST((CASE WHEN length(trim(f[6])) >= 2 AND starts_with(trim(f[6]), '"') AND ends_with(trim(f[6]), '"') THEN substr(trim(f[6]), 2, length(trim(f[6])) - 2) ELSE trim(f[6]) END) AS DOUBLE) END) AS n6, (CASE WHEN regexp_full_match((CASE WHEN length(trim(f[7])) >= 2 AND starts_with(trim(f[7]), '"') AND ends_with(trim(f[7]), '"') THEN substr(trim(f[7]), 2, length(trim(f[7])) - 2) ELSE trim(f[7]) END), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST((CASE WHEN length(trim(f[7])) >= 2 AND starts_with(trim(f[7]), '"') AND ends_with(trim(f[7]), '"') THEN substr(trim(f[7]), 2, length(trim(f[7])) - 2) ELSE trim(f[7]) END) AS DOUBLE) END) AS n7, (CASE WHEN regexp_full_match((CASE WHEN length(trim(f[8])) >= 2 AND starts_with(trim(f[8]), '"') AND ends_with(trim(f[8]), '"') THEN substr(trim(f[8]), 2, length(trim(f[8])) - 2) ELSE trim(f[8]) END), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST((CASE WHEN length(trim(f[8])) >= 2 AND starts_with(trim(f[8]), '"') AND ends_with(trim(f[8]), '"') THEN substr(trim(f[8]), 2, length(trim(f[8])) - 2) ELSE trim(f[8]) END) AS DOUBLE) END) AS n8, (CASE WHEN regexp_full_match((CASE WHEN length(trim(f[9])) >= 2 AND starts_with(trim(f[9]), '"') AND ends_with(trim(f[9]), '"') THEN substr(trim(f[9]), 2, length(trim(f[9])) - 2) ELSE trim(f[9]) END), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST((CASE WHEN length(trim(f[9])) >= 2 AND starts_with(trim(f[9]), '"') AND ends_with(trim(f[9]), '"') THEN substr(trim(f[9]), 2, length(trim(f[9])) - 2) ELSE trim(f[9]) END) AS DOUBLE) END) AS n9, (CASE WHEN regexp_full_match((CASE WHEN length(trim(f[10])) >= 2 AND starts_with(trim(f[10]), '"') AND ends_with(trim(f[10]), '"') THEN substr(trim(f[10]), 2, length(trim(f[10])) - 2) ELSE trim(f[10]) END), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST((CASE WHEN length(trim(f[10])) >= 2 AND starts_with(trim(f[10]), '"') AND ends_with(trim(f[10]), '"') THEN substr(trim(f[10]), 2, length(trim(f[10])) - 2) ELSE trim(f[10]) END) AS DOUBLE) END) AS n10, (CASE WHEN regexp_full_match((CASE WHEN length(trim(f[11])) >= 2 AND starts_with(trim(f[11]), '"') AND ends_with(trim(f[11]), '"') THEN substr(trim(f[11]), 2, length(trim(f[11])) - 2) ELSE trim(f[11]) END), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST((CASE WHEN length(trim(f[11])) >= 2 AND starts_with(trim(f[11]), '"') AND ends_with(trim(f[11]), '"') THEN substr(trim(f[11]), 2, length(trim(f[11])) - 2) ELSE trim(f[11]) END) AS DOUBLE) END) AS n11 FROM l
)
SELECT file_name, line_no, worker, 'RAM' AS counter, ts, n3 AS total, n5 + n6 + n7 + n8 + n9 + n10 + n11 AS used, 8e9::DOUBLE - (n5 + n6 + n7 + n8 + n9 + n10 + n11) AS available, 'R' AS flag
FROM p WHERE k >= 11 AND n3 IS NOT NULL AND n4 IS NOT NULL AND n5 IS NOT NULL AND n6 IS NOT NULL AND n7 IS NOT NULL AND n8 IS NOT NULL AND n9 IS NOT NULL AND n10 IS NOT NULL AND n11 IS NOT NULL AND coalesce(length(worker), 0) > 0 AND ts IS NOT NULL
