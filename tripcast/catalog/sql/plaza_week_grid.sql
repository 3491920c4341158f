-- What this query returns, stated in DuckDB SQL over the tables registered as views by name.
WITH docs AS (
    SELECT DISTINCT trim(tag_id) AS tag_id, exit_plaza_id AS plaza_id, CAST(posted_ts AS DATE) AS p
    FROM qualified_trips WHERE posted_ts IS NOT NULL AND exit_plaza_id IS NOT NULL
)
SELECT tag_id, plaza_id,
       strftime(DATE '2025-05-26' - 7, '%m/%d/%Y') AS day_1, max(CASE WHEN p = DATE '2025-05-26' - 7 THEN 1 ELSE 0 END) AS travelled_1,
       strftime(DATE '2025-05-26' - 6, '%m/%d/%Y') AS day_2, max(CASE WHEN p = DATE '2025-05-26' - 6 THEN 1 ELSE 0 END) AS travelled_2,
       strftime(DATE '2025-05-26' - 5, '%m/%d/%Y') AS day_3, max(CASE WHEN p = DATE '2025-05-26' - 5 THEN 1 ELSE 0 END) AS travelled_3,
       strftime(DATE '2025-05-26' - 4, '%m/%d/%Y') AS day_4, max(CASE WHEN p = DATE '2025-05-26' - 4 THEN 1 ELSE 0 END) AS travelled_4,
       strftime(DATE '2025-05-26' - 3, '%m/%d/%Y') AS day_5, max(CASE WHEN p = DATE '2025-05-26' - 3 THEN 1 ELSE 0 END) AS travelled_5,
       strftime(DATE '2025-05-26' - 2, '%m/%d/%Y') AS day_6, max(CASE WHEN p = DATE '2025-05-26' - 2 THEN 1 ELSE 0 END) AS travelled_6,
       strftime(DATE '2025-05-26' - 1, '%m/%d/%Y') AS day_7, max(CASE WHEN p = DATE '2025-05-26' - 1 THEN 1 ELSE 0 END) AS travelled_7
FROM docs WHERE p BETWEEN DATE '2025-05-26' - 7 AND DATE '2025-05-26'
GROUP BY tag_id, plaza_id
