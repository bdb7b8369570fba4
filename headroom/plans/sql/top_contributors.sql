-- Largest contributing process per overloaded group; ties to smaller position, then name.
-- Parts: usage
SELECT worker, counter, period, rate, arg_min(process, (-contribution, position, process)) AS process, max(contribution) AS contribution FROM report WHERE contribution IS NOT NULL GROUP BY worker, counter, period, rate
