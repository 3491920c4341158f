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
    SELECT tag_id, trip_date FROM trips WHERE entry_plaza_id = '004101'
),
lapsed AS (
    SELECT DISTINCT e.tag_id FROM entering e
    WHERE NOT EXISTS (
        SELECT 1 FROM entering a
        WHERE a.tag_id = e.tag_id AND a.trip_date BETWEEN DATE '2025-05-19' AND DATE '2025-05-25')
),
gaps AS (
    SELECT l.tag_id,
           (SELECT max(trip_date) FROM entering e WHERE e.tag_id = l.tag_id AND e.trip_date < DATE '2025-05-19') AS last_before,
           (SELECT min(trip_date) FROM entering e WHERE e.tag_id = l.tag_id
              AND e.trip_date BETWEEN DATE '2025-05-26' AND DATE '2025-06-01') AS return_date
    FROM lapsed l
)
SELECT tag_id, last_before,
       CAST(DATE '2025-05-19' - last_before AS INTEGER) AS idle_days,
       CASE WHEN DATE '2025-05-19' - last_before > 15 THEN 1 ELSE 0 END AS stale,
       CASE WHEN return_date IS NOT NULL THEN 1 ELSE 0 END AS returned,
       return_date,
       CAST(return_date - last_before AS INTEGER) AS days_away
FROM gaps
WHERE last_before IS NOT NULL
