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
visits AS (
    SELECT DISTINCT exit_plaza_id AS plaza_id, tag_id, trip_date FROM trips
    WHERE exit_plaza_id IS NOT NULL AND trip_date BETWEEN DATE '2025-03-01' AND DATE '2025-05-31'
),
nexts AS (
    SELECT v.plaza_id, v.trip_date, min(w.trip_date) AS after
    FROM visits v LEFT JOIN visits w ON w.plaza_id = v.plaza_id AND w.tag_id = v.tag_id AND w.trip_date > v.trip_date
    GROUP BY v.plaza_id, v.tag_id, v.trip_date
),
waits AS (
    SELECT plaza_id, coalesce(after, DATE '2025-05-31') - trip_date AS days, after IS NOT NULL AS ended FROM nexts
),
risk AS (
    SELECT w.plaza_id, CAST(d.days AS INTEGER) AS days, count(*) AS at_risk,
           count(*) FILTER (WHERE w.ended AND w.days = d.days) AS returns
    FROM waits w JOIN range(1, 100) AS d(days) ON w.days >= d.days
    GROUP BY w.plaza_id, d.days
)
SELECT r.plaza_id, r.days, r.at_risk, r.returns,
       1 - (SELECT product(1 - e.returns / e.at_risk) FROM risk e WHERE e.plaza_id = r.plaza_id AND e.days <= r.days) AS returned_share
FROM risk r
