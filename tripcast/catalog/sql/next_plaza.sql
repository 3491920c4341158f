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
moves AS (
    SELECT tag_id, exit_plaza_id AS from_plaza_id,
           lead(exit_plaza_id) OVER w AS to_plaza_id,
           date_diff('microsecond', exit_ts, lead(exit_ts) OVER w) / 3600000000.0 AS hours
    FROM trips WHERE exit_plaza_id IS NOT NULL
    WINDOW w AS (PARTITION BY tag_id ORDER BY exit_ts, txn_id)
)
SELECT from_plaza_id, to_plaza_id, count(*) AS moves, count(DISTINCT tag_id) AS tags,
       count(*) / sum(count(*)) OVER (PARTITION BY from_plaza_id) AS share,
       median(hours) AS median_hours
FROM moves WHERE to_plaza_id IS NOT NULL
GROUP BY from_plaza_id, to_plaza_id
