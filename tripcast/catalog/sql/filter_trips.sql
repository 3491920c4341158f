-- What this query returns, stated in DuckDB SQL over the tables registered as views by name.
WITH trips AS (
    SELECT * REPLACE (trim(tag_id) AS tag_id), CAST(exit_ts AS DATE) AS trip_date
    FROM toll_txns
    WHERE coalesce(trim(tag_id), '') <> ''
)
SELECT txn_id, tag_id, response_code, entry_plaza_id, exit_plaza_id, exit_ts, posted_ts, trip_date
FROM trips
WHERE exit_plaza_id = '004101' AND response_code = 'A'
