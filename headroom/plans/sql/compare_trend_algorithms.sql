-- The three fits side by side and the one with the smallest training error.
-- Parts: samples
SELECT worker, counter, flag, n, slope_linear, slope_ridge, slope_lasso, rmse_linear, rmse_ridge, rmse_lasso,
       CASE WHEN rmse_linear <= best_rmse * (1 + 1e-12) THEN 'linear'
            WHEN rmse_ridge <= best_rmse * (1 + 1e-12) THEN 'ridge'
            WHEN rmse_lasso <= best_rmse * (1 + 1e-12) THEN 'lasso' END AS best_algo
FROM (
SELECT m.worker, m.counter, m.flag, any_value(m.n) AS n,
       max(CASE WHEN m.algo = 'linear' THEN m.slope END) AS slope_linear,
       max(CASE WHEN m.algo = 'ridge' THEN m.slope END) AS slope_ridge,
       max(CASE WHEN m.algo = 'lasso' THEN m.slope END) AS slope_lasso,
       max(CASE WHEN e.algo = 'linear' THEN e.rmse END) AS rmse_linear,
       max(CASE WHEN e.algo = 'ridge' THEN e.rmse END) AS rmse_ridge,
       max(CASE WHEN e.algo = 'lasso' THEN e.rmse END) AS rmse_lasso,
       min(e.rmse) AS best_rmse
FROM models m JOIN errors e USING (worker, counter, flag, algo) GROUP BY m.worker, m.counter, m.flag
)
