-- Ordinary least squares with intercept per look-back series.
-- Parts: samples
m AS (
SELECT worker, counter, flag, count(*) AS n, var_pop(x::DOUBLE) AS vx, covar_pop(x::DOUBLE, y) AS cxy,
               avg(x::DOUBLE) AS mx, avg(y) AS my FROM points GROUP BY ALL
)
-- a change over the whole series within a few units in the last place of its level is rounding noise: 0
, f AS (SELECT *, CASE WHEN vx = 0 THEN 0.0 ELSE cxy / vx END AS raw FROM m)
SELECT worker, counter, flag, 'linear' AS algo, n,
       CASE WHEN abs(raw) * n <= 2e-15 * abs(my) THEN 0.0 ELSE raw END AS slope,
       my - (CASE WHEN abs(raw) * n <= 2e-15 * abs(my) THEN 0.0 ELSE raw END) * mx AS intercept
FROM f
