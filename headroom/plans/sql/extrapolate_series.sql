-- Ridge predictions at x = n .. 2n per look-back series.
-- Parts: samples
SELECT worker, counter, flag, x, slope * x AS prediction
FROM ridge, LATERAL (SELECT unnest(range(n, 2 * n + 1)) AS x)
