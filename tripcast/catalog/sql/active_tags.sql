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
    SELECT tag_id, trip_date, response_code FROM trips WHERE entry_plaza_id = '004101'
),
active AS (
    SELECT tag_id, max(trip_date) AS recent_date
    FROM entering WHERE trip_date BETWEEN DATE '2025-05-19' AND DATE '2025-05-25'
    GROUP BY tag_id
),
lapsed AS (
    SELECT e.tag_id, max(e.trip_date) AS recent_date
    FROM entering e
    WHERE NOT EXISTS (SELECT 1 FROM active a WHERE a.tag_id = e.tag_id)
    GROUP BY e.tag_id
),
cohort AS (
    SELECT tag_id, recent_date, 1 AS in_window, recent_date AS anchor_date FROM active
    UNION ALL
    SELECT tag_id, recent_date, 0 AS in_window, DATE '2025-05-19' AS anchor_date FROM lapsed
)
SELECT tag_id, recent_date FROM active
