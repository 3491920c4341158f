-- What this query returns, stated in DuckDB SQL over the tables registered as views by name.
WITH latest AS (
    SELECT * FROM toll_txns
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY posted_ts DESC) = 1
),
trips AS (
    SELECT * REPLACE (trim(tag_id) AS tag_id), CAST(exit_ts AS DATE) AS trip_date
    FROM latest
    WHERE coalesce(trim(tag_id), '') <> ''
)
SELECT tag_id, exit_plaza_id AS plaza_id,
       max(CASE WHEN discount_amount > 0 THEN 1 ELSE 0 END) AS discount_applied,
       count(*) AS trip_count, count(DISTINCT trip_date) AS day_count
FROM trips
WHERE exit_plaza_id IS NOT NULL AND trip_date BETWEEN DATE '2025-03-01' AND DATE '2025-05-26' - 1
GROUP BY tag_id, exit_plaza_id
