-- First forecast step above the limit for every crossing series (by brute force over all steps).
-- Parts: samples
steps AS (
SELECT r.worker, r.counter, r.flag, x, r.slope * x AS prediction
            FROM ridge r, LATERAL (SELECT unnest(range(r.n, 2 * r.n + 1)) AS x)
)
SELECT v.worker, v.counter, v.flag, min(st.x) AS first_x,
       TIMESTAMP '2026-02-01 00:00:00' + to_seconds(min(st.x)) AS first_ts,
       arg_min(st.prediction, st.x) AS first_used, any_value(v."limit") AS "limit"
FROM verdicts v JOIN steps st USING (worker, counter, flag)
WHERE v.crossed AND st.prediction > v."limit" GROUP BY v.worker, v.counter, v.flag
