-- What this query returns, stated in DuckDB SQL over the tables registered as views by name.
WITH latest AS (
    SELECT * FROM toll_txns
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY posted_ts DESC) = 1
),
trips AS (
    SELECT * REPLACE (trim(tag_id) AS tag_id), CAST(exit_ts AS DATE) AS trip_date
    FROM latest
    WHERE coalesce(trim(tag_id), '') <> ''
),
run_dates AS (
    SELECT CAST(d AS DATE) AS as_of FROM range(DATE '2025-04-01', DATE '2025-06-01', INTERVAL 1 DAY) AS r(d)
),
posted AS (
    SELECT DISTINCT tag_id, exit_plaza_id AS plaza_id, CAST(posted_ts AS DATE) AS p
    FROM trips WHERE exit_plaza_id IS NOT NULL
),
grid AS (
    SELECT r.as_of, p.tag_id, p.plaza_id,
           max(CASE WHEN p.p = r.as_of - 7 THEN 1 ELSE 0 END) AS travelled_1,
           max(CASE WHEN p.p = r.as_of - 6 THEN 1 ELSE 0 END) AS travelled_2,
           max(CASE WHEN p.p = r.as_of - 5 THEN 1 ELSE 0 END) AS travelled_3,
           max(CASE WHEN p.p = r.as_of - 4 THEN 1 ELSE 0 END) AS travelled_4,
           max(CASE WHEN p.p = r.as_of - 3 THEN 1 ELSE 0 END) AS travelled_5,
           max(CASE WHEN p.p = r.as_of - 2 THEN 1 ELSE 0 END) AS travelled_6,
           max(CASE WHEN p.p = r.as_of - 1 THEN 1 ELSE 0 END) AS travelled_7
    FROM run_dates r JOIN posted p ON p.p BETWEEN r.as_of - 7 AND r.as_of
    WHERE p.plaza_id IN (SELECT plaza_id FROM toll_plazas)
    GROUP BY r.as_of, p.tag_id, p.plaza_id
),
tagday AS (
    SELECT tag_id, trip_date, bool_or(coalesce(contains(reason_desc, 'Daily'), false)) AS daily
    FROM trips WHERE trip_date >= DATE '2025-03-01'
    GROUP BY tag_id, trip_date
),
hstat AS (
    SELECT k.as_of, k.tag_id, count(*) AS unique_days,
           CAST(k.as_of - max(t.trip_date) AS INTEGER) AS min_days,
           CAST(k.as_of - min(t.trip_date) AS INTEGER) AS max_days,
           CAST(bool_or(t.daily) AS INTEGER) AS daily_pass
    FROM (SELECT DISTINCT as_of, tag_id FROM grid) k
    JOIN tagday t ON t.tag_id = k.tag_id AND t.trip_date < k.as_of
    GROUP BY k.as_of, k.tag_id
),
disc AS (
    SELECT k.as_of, k.tag_id, k.plaza_id, max(CASE WHEN t.discount_amount > 0 THEN 1 ELSE 0 END) AS discount_applied
    FROM (SELECT DISTINCT as_of, tag_id, plaza_id FROM grid) k
    JOIN trips t ON t.tag_id = k.tag_id AND t.exit_plaza_id = k.plaza_id
     AND t.trip_date >= DATE '2025-03-01' AND t.trip_date < k.as_of
    GROUP BY k.as_of, k.tag_id, k.plaza_id
),
rows_ AS (
    SELECT g.*, h.unique_days, h.min_days, h.max_days, h.daily_pass, d.discount_applied
    FROM grid g
    JOIN hstat h ON h.as_of = g.as_of AND h.tag_id = g.tag_id
    JOIN disc d ON d.as_of = g.as_of AND d.tag_id = g.tag_id AND d.plaza_id = g.plaza_id
),
scored AS (
    SELECT *,
           1.0 / (1.0 + exp(-(
               4.4259 * (CAST(unique_days AS DOUBLE) / nullif(CAST(max_days AS DOUBLE), 0))
             - 1.962858 * (CASE WHEN min_days > 15 THEN 1 ELSE 0 END)
             - 0.352331 * travelled_1 + 0.20997 * travelled_2 + 0.194127 * travelled_3
             + 0.186123 * travelled_4 + 0.105154 * travelled_5 + 0.19696 * travelled_6
             + 0.274139 * travelled_7 + 0.280865 * daily_pass + 0.15187 * discount_applied))) AS probability
    FROM rows_
),
backtest AS (
    SELECT s.as_of, s.tag_id, s.plaza_id, s.probability,
           CASE WHEN EXISTS (SELECT 1 FROM trips t WHERE t.tag_id = s.tag_id AND t.exit_plaza_id = s.plaza_id
                             AND t.trip_date = s.as_of) THEN 1 ELSE 0 END AS passed
    FROM scored s
),
april AS (
    SELECT round(probability, 9) AS x, sum(passed) AS s, count(*) AS n
    FROM backtest WHERE as_of <= DATE '2025-04-30' AND probability IS NOT NULL GROUP BY 1
),
sums AS (
    SELECT x, sum(s) OVER w AS s, sum(n) OVER w AS n, sum(s) OVER w - s AS s0, sum(n) OVER w - n AS n0 FROM april WINDOW w AS (ORDER BY x)
),
-- The best rising mapping: the highest over starts of the lowest mean over ends.
lowest AS (
    SELECT j.x AS start, k.x AS x, min((k.s - j.s0) / (k.n - j.n0)) OVER (PARTITION BY j.x ORDER BY k.x DESC) AS m
    FROM sums j JOIN sums k ON k.x >= j.x
),
mapping AS (SELECT x, max(m) AS c FROM lowest GROUP BY x),
calibrated AS (
    SELECT b.*, CASE WHEN b.probability IS NOT NULL THEN coalesce(m.c, (SELECT min(c) FROM mapping)) END AS calibrated
    FROM (SELECT *, round(probability, 9) AS r FROM backtest WHERE as_of > DATE '2025-04-30') b ASOF LEFT JOIN mapping m ON m.x <= b.r
)
SELECT as_of, tag_id, plaza_id, probability, passed, calibrated FROM calibrated
