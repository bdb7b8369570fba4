-- Lasso slope sign(b) * max(0, 2|b| - 100) / (2a) through the origin per look-back series.
-- Parts: samples
SELECT worker, counter, flag, 'lasso' AS algo, n,
       CASE WHEN a = 0 THEN 0.0 ELSE sign(b) * greatest(0.0, 2 * abs(b) - 100) / (2 * a) END AS slope, 0.0 AS intercept
FROM moments
