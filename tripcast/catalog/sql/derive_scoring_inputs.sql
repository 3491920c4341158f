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
posted AS (
    SELECT tag_id, exit_plaza_id AS plaza_id, CAST(posted_ts AS DATE) AS p
    FROM trips
    WHERE exit_plaza_id IS NOT NULL AND CAST(posted_ts AS DATE) BETWEEN DATE '2025-05-26' - 7 AND DATE '2025-05-26'
),
grid AS (
    SELECT tag_id, plaza_id,
           max(CASE WHEN p = DATE '2025-05-26' - 7 THEN 1 ELSE 0 END) AS travelled_1,
       max(CASE WHEN p = DATE '2025-05-26' - 6 THEN 1 ELSE 0 END) AS travelled_2,
       max(CASE WHEN p = DATE '2025-05-26' - 5 THEN 1 ELSE 0 END) AS travelled_3,
       max(CASE WHEN p = DATE '2025-05-26' - 4 THEN 1 ELSE 0 END) AS travelled_4,
       max(CASE WHEN p = DATE '2025-05-26' - 3 THEN 1 ELSE 0 END) AS travelled_5,
       max(CASE WHEN p = DATE '2025-05-26' - 2 THEN 1 ELSE 0 END) AS travelled_6,
       max(CASE WHEN p = DATE '2025-05-26' - 1 THEN 1 ELSE 0 END) AS travelled_7
    FROM posted GROUP BY tag_id, plaza_id
),
hstat AS (
    SELECT tag_id, count(DISTINCT trip_date) AS unique_days,
           CAST(DATE '2025-05-26' - max(trip_date) AS INTEGER) AS min_days,
           CAST(DATE '2025-05-26' - min(trip_date) AS INTEGER) AS max_days,
           CAST(bool_or(coalesce(contains(reason_desc, 'Daily'), false)) AS INTEGER) AS daily_pass
    FROM trips WHERE trip_date BETWEEN DATE '2025-03-01' AND DATE '2025-05-26' - 1
    GROUP BY tag_id
),
disc AS (
    SELECT tag_id, exit_plaza_id AS plaza_id, max(CASE WHEN discount_amount > 0 THEN 1 ELSE 0 END) AS discount_applied
    FROM trips WHERE exit_plaza_id IS NOT NULL AND trip_date BETWEEN DATE '2025-03-01' AND DATE '2025-05-26' - 1
    GROUP BY tag_id, exit_plaza_id
)
SELECT g.tag_id, g.plaza_id, DATE '2025-05-26' AS as_of, g.travelled_1, g.travelled_2, g.travelled_3, g.travelled_4, g.travelled_5, g.travelled_6, g.travelled_7,
       coalesce(h.daily_pass, 0) AS daily_pass
FROM grid g LEFT JOIN hstat h ON h.tag_id = g.tag_id
