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
away AS (SELECT tag_id, txn_id, entry_ts, exit_ts FROM trips WHERE entry_ts < exit_ts),
-- The most trips at once are under way when one of them starts.
meetings AS (
    SELECT a.tag_id, a.txn_id, count(*) AS n
    FROM away a JOIN away b ON b.tag_id = a.tag_id AND b.entry_ts <= a.entry_ts AND b.exit_ts > a.entry_ts
    GROUP BY a.tag_id, a.txn_id
),
most AS (SELECT tag_id, max(n) AS n FROM meetings GROUP BY tag_id)
SELECT t.tag_id, count(*) AS trips,
       count(DISTINCT nullif(replace(lower(vehicle_number), ' ', ''), '')) AS vehicles,
       coalesce(any_value(m.n), 0) AS most_at_once
FROM trips t LEFT JOIN most m ON m.tag_id = t.tag_id
GROUP BY t.tag_id
HAVING vehicles > 1 OR most_at_once > 1
