-- Ridge slope 2b / (2a + 100) through the origin per look-back series.
-- Parts: samples
SELECT worker, counter, flag, 'ridge' AS algo, n, slope, 0.0 AS intercept FROM ridge
