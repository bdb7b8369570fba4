-- Trailing mean over full windows of 3 points; shorter series unchanged.
-- Parts: samples
framed AS (
  SELECT worker, counter, flag, x, y,
         count(*) OVER w AS k, avg(y) OVER w AS m,
         count(*) OVER (PARTITION BY worker, counter, flag) AS n
  FROM points WINDOW w AS (PARTITION BY worker, counter, flag ORDER BY x ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
)
SELECT worker, counter, flag, x, CASE WHEN n < 3 THEN y ELSE m END AS y FROM framed WHERE n < 3 OR k = 3
