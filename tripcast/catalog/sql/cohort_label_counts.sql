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
    SELECT entry_plaza_id AS plaza_id, tag_id, trip_date, response_code
    FROM trips WHERE entry_plaza_id IS NOT NULL
),
active AS (
    SELECT plaza_id, tag_id, max(trip_date) AS recent_date
    FROM entering WHERE trip_date BETWEEN DATE '2025-05-19' AND DATE '2025-05-25'
    GROUP BY plaza_id, tag_id
),
lapsed AS (
    SELECT e.plaza_id, e.tag_id, max(e.trip_date) AS recent_date
    FROM entering e
    WHERE NOT EXISTS (SELECT 1 FROM active a WHERE a.plaza_id = e.plaza_id AND a.tag_id = e.tag_id)
    GROUP BY e.plaza_id, e.tag_id
),
cohort AS (
    SELECT plaza_id, tag_id, recent_date, 1 AS in_window, recent_date AS anchor_date FROM active
    UNION ALL
    SELECT plaza_id, tag_id, recent_date, 0 AS in_window, DATE '2025-05-19' AS anchor_date FROM lapsed
),
accepted_lapsed AS (
    SELECT DISTINCT e.plaza_id, e.tag_id FROM entering e
    WHERE e.response_code = 'A'
      AND NOT EXISTS (SELECT 1 FROM active a WHERE a.plaza_id = e.plaza_id AND a.tag_id = e.tag_id)
)
SELECT c.plaza_id,
       count(*) AS tags,
       CAST(sum(in_window) AS BIGINT) AS positives,
       CAST(sum(1 - in_window) AS BIGINT) AS negatives,
       CAST(sum(CASE WHEN in_window = 0 AND recent_date > DATE '2025-05-25' THEN 1 ELSE 0 END) AS BIGINT) AS negatives_after_window,
       CAST(sum(in_window) AS BIGINT)
         + coalesce((SELECT count(*) FROM accepted_lapsed l WHERE l.plaza_id = c.plaza_id), 0) AS accepted_tags
FROM cohort c
GROUP BY c.plaza_id
