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
SELECT trip_date, entry_plaza_id, exit_plaza_id,
       count(*) AS trips,
       count(DISTINCT tag_id) AS tags,
       avg(CASE WHEN entry_ts <= exit_ts THEN date_diff('microsecond', entry_ts, exit_ts) / 60000000.0 END) AS avg_minutes
FROM trips
WHERE entry_plaza_id IS NOT NULL AND exit_plaza_id IS NOT NULL
GROUP BY trip_date, entry_plaza_id, exit_plaza_id
