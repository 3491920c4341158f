-- What this query returns, stated in DuckDB SQL over the tables registered as views by name.
WITH docs AS (
    SELECT DISTINCT trim(tag_id) AS tag_id, exit_plaza_id AS plaza_id, CAST(posted_ts AS DATE) AS p
    FROM qualified_trips WHERE posted_ts IS NOT NULL AND exit_plaza_id IS NOT NULL
),
run_dates AS (
    SELECT CAST(d AS DATE) AS as_of FROM range(DATE '2025-03-08', DATE '2025-06-01', INTERVAL 1 DAY) AS r(d)
)
SELECT r.as_of, d.tag_id, d.plaza_id,
       strftime(r.as_of - 7, '%m/%d/%Y') AS day_1, max(CASE WHEN d.p = r.as_of - 7 THEN 1 ELSE 0 END) AS travelled_1,
       strftime(r.as_of - 6, '%m/%d/%Y') AS day_2, max(CASE WHEN d.p = r.as_of - 6 THEN 1 ELSE 0 END) AS travelled_2,
       strftime(r.as_of - 5, '%m/%d/%Y') AS day_3, max(CASE WHEN d.p = r.as_of - 5 THEN 1 ELSE 0 END) AS travelled_3,
       strftime(r.as_of - 4, '%m/%d/%Y') AS day_4, max(CASE WHEN d.p = r.as_of - 4 THEN 1 ELSE 0 END) AS travelled_4,
       strftime(r.as_of - 3, '%m/%d/%Y') AS day_5, max(CASE WHEN d.p = r.as_of - 3 THEN 1 ELSE 0 END) AS travelled_5,
       strftime(r.as_of - 2, '%m/%d/%Y') AS day_6, max(CASE WHEN d.p = r.as_of - 2 THEN 1 ELSE 0 END) AS travelled_6,
       strftime(r.as_of - 1, '%m/%d/%Y') AS day_7, max(CASE WHEN d.p = r.as_of - 1 THEN 1 ELSE 0 END) AS travelled_7
FROM run_dates r JOIN docs d ON d.p BETWEEN r.as_of - 7 AND r.as_of
GROUP BY r.as_of, d.tag_id, d.plaza_id
