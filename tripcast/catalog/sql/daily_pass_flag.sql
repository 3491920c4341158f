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
hist AS (
    SELECT tag_id, trip_date, reason_desc FROM trips WHERE trip_date BETWEEN DATE '2025-03-01' AND DATE '2025-05-26' - 1
)
SELECT tag_id, CAST(bool_or(coalesce(contains(reason_desc, 'Daily'), false)) AS INTEGER) AS daily_pass
FROM hist GROUP BY tag_id
