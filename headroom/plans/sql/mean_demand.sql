-- Mean of every process's non-null values per worker, counter and period.
-- Parts: usage
SELECT worker, counter, period, any_value(period_id) AS period_id, process, avg(value) AS mean_value, count(value) AS samples FROM long GROUP BY worker, counter, period, process
