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
SELECT tag_id, txn_id, exit_ts, exit_plaza_id
FROM trips
QUALIFY row_number() OVER (PARTITION BY tag_id ORDER BY exit_ts DESC, txn_id DESC) = 1
