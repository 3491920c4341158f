-- What this query returns, stated in DuckDB SQL over the tables registered as views by name.
WITH trips AS (
    SELECT * REPLACE (trim(tag_id) AS tag_id), CAST(exit_ts AS DATE) AS trip_date
    FROM toll_txns
    WHERE coalesce(trim(tag_id), '') <> ''
)
SELECT DISTINCT exit_plaza_id AS plaza_id
FROM trips
WHERE exit_plaza_id IS NOT NULL AND CAST(posted_ts AS DATE) BETWEEN DATE '2025-05-26' - 7 AND DATE '2025-05-26'
