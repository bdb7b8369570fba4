-- Least-squares slope through the origin per look-back series.
-- Parts: samples
SELECT worker, counter, flag, 'linear' AS algo, n, CASE WHEN a = 0 THEN 0.0 ELSE b / a END AS slope, 0.0 AS intercept FROM moments
