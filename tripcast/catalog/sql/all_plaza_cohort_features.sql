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
entering AS (
    SELECT entry_plaza_id AS plaza_id, tag_id, trip_date, response_code
    FROM trips WHERE entry_plaza_id IS NOT NULL
),
active AS (
    SELECT plaza_id, tag_id, max(trip_date) AS recent_date
    FROM entering WHERE trip_date BETWEEN DATE '2025-05-19' AND DATE '2025-05-25'
    GROUP BY plaza_id, tag_id
),
lapsed AS (
    SELECT e.plaza_id, e.tag_id, max(e.trip_date) AS recent_date
    FROM entering e
    WHERE NOT EXISTS (SELECT 1 FROM active a WHERE a.plaza_id = e.plaza_id AND a.tag_id = e.tag_id)
    GROUP BY e.plaza_id, e.tag_id
),
cohort AS (
    SELECT plaza_id, tag_id, recent_date, 1 AS in_window, recent_date AS anchor_date FROM active
    UNION ALL
    SELECT plaza_id, tag_id, recent_date, 0 AS in_window, DATE '2025-05-19' AS anchor_date FROM lapsed
),
wk AS (
    SELECT c.plaza_id, c.tag_id, t.trip_date, t.discount_amount, c.anchor_date - t.trip_date AS gap
    FROM cohort c JOIN trips t ON t.tag_id = c.tag_id AND t.exit_plaza_id = c.plaza_id
    WHERE t.trip_date BETWEEN c.anchor_date - 7 AND c.anchor_date - 1
),
wkday AS (
    SELECT plaza_id, tag_id, trip_date, sum(discount_amount) AS total
    FROM wk GROUP BY plaza_id, tag_id, trip_date
),
wkagg AS (
    SELECT plaza_id, tag_id,
           max(CASE WHEN gap = 1 THEN 1 ELSE 0 END) AS travelled_1,
           max(CASE WHEN gap = 2 THEN 1 ELSE 0 END) AS travelled_2,
           max(CASE WHEN gap = 3 THEN 1 ELSE 0 END) AS travelled_3,
           max(CASE WHEN gap = 4 THEN 1 ELSE 0 END) AS travelled_4,
           max(CASE WHEN gap = 5 THEN 1 ELSE 0 END) AS travelled_5,
           max(CASE WHEN gap = 6 THEN 1 ELSE 0 END) AS travelled_6,
           max(CASE WHEN gap = 7 THEN 1 ELSE 0 END) AS travelled_7
    FROM wk GROUP BY plaza_id, tag_id
),
lastday AS (
    SELECT plaza_id, tag_id, CAST(total AS DOUBLE) AS discount
    FROM wkday
    QUALIFY row_number() OVER (PARTITION BY plaza_id, tag_id ORDER BY trip_date DESC) = 1
),
anchors AS (SELECT DISTINCT tag_id, anchor_date FROM cohort),
ahist AS (
    SELECT a.tag_id, a.anchor_date,
           count(DISTINCT t.trip_date) AS unique_days,
           count(*) AS trip_count,
           CAST(min(a.anchor_date - t.trip_date) AS INTEGER) AS min_days,
           CAST(max(a.anchor_date - t.trip_date) AS INTEGER) AS max_days,
           CAST(max(t.trip_date) - min(t.trip_date) AS INTEGER) AS span_days,
           CAST(bool_or(coalesce(contains(t.reason_desc, 'Daily'), false)) AS INTEGER) AS daily_pass
    FROM anchors a JOIN trips t ON t.tag_id = a.tag_id
    WHERE t.trip_date BETWEEN DATE '2025-03-01' AND a.anchor_date - 1
    GROUP BY a.tag_id, a.anchor_date
),
feat AS (
    SELECT c.tag_id, c.plaza_id,
           strftime(c.anchor_date - 1, '%Y-%m-%d') AS day_1, coalesce(w.travelled_1, 0) AS travelled_1,
           strftime(c.anchor_date - 2, '%Y-%m-%d') AS day_2, coalesce(w.travelled_2, 0) AS travelled_2,
           strftime(c.anchor_date - 3, '%Y-%m-%d') AS day_3, coalesce(w.travelled_3, 0) AS travelled_3,
           strftime(c.anchor_date - 4, '%Y-%m-%d') AS day_4, coalesce(w.travelled_4, 0) AS travelled_4,
           strftime(c.anchor_date - 5, '%Y-%m-%d') AS day_5, coalesce(w.travelled_5, 0) AS travelled_5,
           strftime(c.anchor_date - 6, '%Y-%m-%d') AS day_6, coalesce(w.travelled_6, 0) AS travelled_6,
           strftime(c.anchor_date - 7, '%Y-%m-%d') AS day_7, coalesce(w.travelled_7, 0) AS travelled_7,
           coalesce(l.discount, 0.0) AS discount,
           coalesce(h.span_days, 0) AS span_days, coalesce(h.min_days, 0) AS min_days,
           coalesce(h.max_days, 0) AS max_days, coalesce(h.unique_days, 0) AS unique_days,
           coalesce(h.trip_count, 0) AS trip_count, coalesce(h.daily_pass, 0) AS daily_pass
    FROM cohort c
    LEFT JOIN wkagg w ON w.plaza_id = c.plaza_id AND w.tag_id = c.tag_id
    LEFT JOIN lastday l ON l.plaza_id = c.plaza_id AND l.tag_id = c.tag_id
    LEFT JOIN ahist h ON h.tag_id = c.tag_id AND h.anchor_date = c.anchor_date
)
SELECT tag_id, plaza_id, day_1, travelled_1, day_2, travelled_2, day_3, travelled_3, day_4, travelled_4, day_5, travelled_5, day_6, travelled_6, day_7, travelled_7, discount, span_days, min_days, max_days, unique_days, trip_count, daily_pass FROM feat
